-- uses: valid_posts
WITH moves AS (
    SELECT seq, post_id, received_at,
        concat(doc->>'data_task_source', '|', doc->>'data_task_id') AS id,
        [doc->>'$.data_task_status.category', doc->>'$.data_task_status.detail'] AS stage
    FROM valid_posts
    WHERE endpoint = 'tms_task'
), stays AS (
    SELECT * FROM moves QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY id ORDER BY seq)
)
SELECT id, post_id, stage[1] AS stage_category, stage[2] AS stage_detail, received_at AS entered_at,
    received_at + INTERVAL 312 HOURS AS overdue_at
FROM stays
QUALIFY stage_category IS DISTINCT FROM 'Done' AND overdue_at < coalesce(
    lead(received_at) OVER (PARTITION BY id ORDER BY seq), (SELECT max(received_at) FROM api_posts))
