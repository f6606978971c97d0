WITH created AS (
    SELECT CAST(created_at AS DATE) AS day, count(*) AS n
    FROM tms_tasks WHERE status.category = 'Todo' GROUP BY day
), completed AS (
    SELECT CAST(updated_at AS DATE) AS day, count(*) AS n
    FROM tms_tasks WHERE status.category = 'Done' GROUP BY day
)
SELECT day, coalesce(created.n, 0) AS created, coalesce(completed.n, 0) AS completed
FROM created FULL JOIN completed USING (day)
WHERE day BETWEEN '2025-05-31' AND '2025-06-30'
