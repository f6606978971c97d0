SELECT *,
    CAST(rank() OVER (PARTITION BY year, month ORDER BY num_tasks_created DESC) AS INT) AS rank
FROM (
    SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
        creator_id, count(*) AS num_tasks_created
    FROM tms_tasks
    GROUP BY ALL)
