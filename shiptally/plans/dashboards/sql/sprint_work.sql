SELECT s.name AS sprint_name, CAST(s.ended_at AS DATE) AS ended_on, e.name AS epic_name, t.id,
    t.source, CAST(t.points AS DOUBLE) AS size,
    greatest(1, (SELECT count(*) FROM entity_links l
        WHERE l.model = 'tms_TaskProjectRelationship' AND l.from_id = t.id)) AS projects
FROM tms_tasks t
LEFT JOIN entities s ON s.model = 'tms_Sprint' AND s.id = t.sprint_id
LEFT JOIN entities e ON e.model = 'tms_Epic' AND e.id = t.epic_id
WHERE t.status.category = 'Done' AND t.sprint_id != ''
