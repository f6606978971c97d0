SELECT t.id, e.name AS epic_name, e.status.detail = 'In Progress' AS in_progress,
    t.status.detail AS status_detail, t.type.detail AS type_detail,
    t.status.category = 'Done' AS is_done, CAST(coalesce(t.points, 1) AS DOUBLE) AS size,
    IF(is_done, size, 0) AS done_size,
    CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INT) AS created_week,
    CAST(status_changed_at AS DATE) - CAST(dayofweek(status_changed_at) AS INT) AS changed_week
FROM tms_tasks t JOIN entities e ON e.model = 'tms_Epic' AND e.id = t.epic_id
WHERE t.source = 'Jira' AND t.type.detail IS DISTINCT FROM 'Epic'
