-- Tasks are in one deadlock if each reaches the other in the transitive closure.
WITH RECURSIVE edges AS (
    SELECT from_id, to_id FROM entity_links
    WHERE model = 'tms_TaskDependency' AND blocking
        AND from_id IN (SELECT id FROM tms_tasks) AND to_id IN (SELECT id FROM tms_tasks)
), closure AS (
    SELECT from_id, to_id FROM edges
    UNION
    SELECT c.from_id, e.to_id FROM closure c JOIN edges e ON e.from_id = c.to_id
)
SELECT there.from_id AS id, min(t.id) AS deadlock_id, count(*) AS tasks,
    count(*) FILTER (t.status.category IS DISTINCT FROM 'Done') AS open_tasks
FROM closure there
JOIN closure back ON back.from_id = there.to_id AND back.to_id = there.from_id
JOIN tms_tasks t ON t.id = there.to_id
GROUP BY there.from_id
