-- uses: stage_visits
WITH sums AS (
    SELECT id, sum(ms) FILTER (stage_category = 'Todo') AS todo_ms,
        sum(ms) FILTER (stage_category = 'InProgress') AS in_progress_ms,
        sum(ms) FILTER (stage_category = 'Done') AS done_ms,
        sum(ms) FILTER (coalesce(stage_category, '') NOT IN ('Todo', 'InProgress', 'Done'))
            AS other_ms
    FROM stage_visits GROUP BY id
)
SELECT t.id, CAST(coalesce(COLUMNS('_ms$'), IF(lower(status.category) = 'done', 0, NULL)) AS BIGINT)
FROM tms_tasks t LEFT JOIN sums s ON s.id = t.id
WHERE origin = 'myjirasrc' AND (s.id IS NOT NULL OR lower(status.category) = 'done')
