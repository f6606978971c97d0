WITH RECURSIVE members AS (
    SELECT id AS top, id FROM tms_tasks
    UNION
    SELECT top, t.id FROM members m JOIN tms_tasks t ON t.parent_id = m.id
)
SELECT top AS id, count(*) AS tasks, sum(coalesce(points, 1)) AS points,
    sum(IF(status.category = 'Done', coalesce(points, 1), 0)) AS done_points
FROM members JOIN tms_tasks USING (id)
GROUP BY top
