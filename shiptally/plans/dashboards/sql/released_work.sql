SELECT r.name AS release_name, CAST(r.ended_at AS DATE) AS released_on, t.id, e.name AS epic_name
FROM tms_tasks t
JOIN entity_links l ON l.model = 'tms_TaskReleaseRelationship' AND l.from_id = t.id
JOIN entities r ON r.model = 'tms_Release' AND r.id = l.to_id
LEFT JOIN entities e ON e.model = 'tms_Epic' AND e.id = t.epic_id
WHERE t.source = 'Jira' AND t.status.category = 'Done'
