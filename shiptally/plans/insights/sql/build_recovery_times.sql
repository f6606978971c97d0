WITH builds AS (
    SELECT pipeline_id, ended_at, status.category FROM cicd_builds
    WHERE pipeline_id IS NOT NULL AND ended_at IS NOT NULL
), breakages AS (
    SELECT f.pipeline_id, s.ended_at AS fixed_at, min(f.ended_at) AS broke_at
    FROM (FROM builds WHERE category = 'Failed') f
    ASOF LEFT JOIN (FROM builds WHERE category = 'Success') s
        ON s.pipeline_id = f.pipeline_id AND f.ended_at < s.ended_at
    GROUP BY ALL
)
SELECT pipeline_id, count(*) AS breakages,
    avg(epoch_us(fixed_at) - epoch_us(broke_at)) / 3600e6 AS avg_hours,
    max(epoch_us(fixed_at) - epoch_us(broke_at)) / 3600e6 AS max_hours,
    max(broke_at) FILTER (fixed_at IS NULL) AS broken_since
FROM breakages
GROUP BY pipeline_id
