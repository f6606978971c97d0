-- uses: valid_posts
WITH reports AS (
    SELECT doc->>'$.data_task_status.category' AS category,
        concat(doc->>'data_task_source', '|', doc->>'data_task_id') AS id,
        CAST(try_cast(doc->>IF(category = 'Todo', 'data_task_created_at', 'data_task_updated_at')
            AS TIMESTAMPTZ) AS DATE) AS day, received_at
    FROM valid_posts
    WHERE endpoint = 'tms_task'
), first_reports AS (
    SELECT day, category, id, min(received_at) >= day + INTERVAL 25 HOURS AS is_late
    FROM reports
    WHERE category IN ('Todo', 'Done')
    GROUP BY day, category, id
)
SELECT day, count(*) FILTER (category = 'Todo') AS created,
    count(*) FILTER (category = 'Done') AS completed,
    count(*) FILTER (category = 'Todo' AND is_late) AS late_created,
    count(*) FILTER (category = 'Done' AND is_late) AS late_completed
FROM first_reports
GROUP BY day
