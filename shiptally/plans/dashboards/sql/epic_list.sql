SELECT e.id AS epic_id, t.id AS task_id, e.uid, e.name, e.status.detail AS status_detail,
    e.description, t.status_changed_at
FROM entities e LEFT JOIN tms_tasks t ON t.uid = e.uid
WHERE e.model = 'tms_Epic' AND e.source = 'Jira' AND e.name != ''
ORDER BY status_changed_at DESC NULLS FIRST
