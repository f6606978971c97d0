-- uses: stage_visits
WITH visited AS (
    SELECT id, stage_category, stage_detail, CAST(sum(ms) AS BIGINT) AS duration_ms
    FROM stage_visits GROUP BY ALL
), in_use AS (
    SELECT DISTINCT origin, stage_category, stage_detail FROM visited JOIN tms_tasks USING (id)
), skipped AS (
    SELECT id, stage_category, stage_detail, 0
    FROM tms_tasks JOIN in_use USING (origin)
    ANTI JOIN visited USING (id, stage_category, stage_detail)
    WHERE lower(status.category) = 'done'
)
SELECT id, uid, name, created_at, status.category AS current_category, status_changed_at,
    stage_category, stage_detail, duration_ms
FROM (FROM visited UNION FROM skipped) JOIN tms_tasks USING (id)
