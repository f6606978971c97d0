WITH RECURSIVE rooted AS (
    SELECT id, id AS root_id, 0 AS depth
    FROM tms_tasks t WHERE NOT EXISTS (SELECT 1 FROM tms_tasks p WHERE p.id = t.parent_id)
    UNION ALL
    SELECT t.id, root_id, depth + 1 FROM rooted r JOIN tms_tasks t ON t.parent_id = r.id
)
SELECT id, root_id, depth, root_id IS NULL AS cyclic FROM tms_tasks LEFT JOIN rooted USING (id)
