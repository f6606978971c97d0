-- A breadth-first search from every task, carrying the tasks seen so far.
WITH RECURSIVE edges AS (
    SELECT from_id, to_id FROM entity_links
    WHERE model = 'tms_TaskDependency' AND blocking
        AND from_id IN (SELECT id FROM tms_tasks) AND to_id IN (SELECT id FROM tms_tasks)
), search AS (
    SELECT from_id AS id, 1 AS distance, list(DISTINCT to_id) AS frontier, frontier AS seen
    FROM edges GROUP BY from_id
    UNION ALL
    SELECT id, distance + 1, list(DISTINCT to_id), seen || list(DISTINCT to_id)
    FROM (SELECT *, unnest(frontier) AS from_id FROM search) JOIN edges USING (from_id)
    WHERE NOT list_contains(seen, to_id)
    GROUP BY id, distance, seen
)
SELECT s.id, count(*) FILTER (t.id != s.id) AS blockers,
    count(*) FILTER (t.id != s.id AND t.status.category IS DISTINCT FROM 'Done') AS open_blockers,
    max(IF(t.id = s.id, 0, distance)) AS max_distance, bool_or(t.id = s.id) AS in_cycle
FROM (SELECT id, distance, unnest(frontier) AS reached FROM search) s
JOIN tms_tasks t ON t.id = s.reached
GROUP BY s.id
