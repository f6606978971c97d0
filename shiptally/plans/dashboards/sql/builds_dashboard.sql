-- uses: named_builds
WITH recent AS (
    FROM named_builds WHERE created_at >= '2025-05-31' AND created_at < '2025-06-30'
), cards AS (
    SELECT 'by_name' AS card, name AS label, CAST(NULL AS DATE) AS week,
        CAST(count(*) AS DOUBLE) AS value
    FROM recent GROUP BY name
    UNION ALL SELECT 'by_status', category, NULL, count(*) FROM recent GROUP BY category
    UNION ALL SELECT 'unsuccessful', name, NULL, count(*) FROM recent
        WHERE success = 0 GROUP BY name
    UNION ALL SELECT 'reliability', NULL, NULL, avg(success) FROM recent
    UNION ALL SELECT 'avg_minutes', NULL, NULL, avg(minutes) FROM recent
    UNION ALL SELECT 'weekly_minutes', name, monday, avg(minutes)
    FROM recent WHERE is_known GROUP BY name, monday
    UNION ALL SELECT 'avg_steps', NULL, NULL, avg(steps) FROM recent
    UNION ALL SELECT 'per_week', NULL, NULL, avg(builds)
    FROM (SELECT count(*) AS builds FROM recent GROUP BY sunday)
)
SELECT * REPLACE (value + IF(card LIKE '%minutes', trunc(value / 518400) * 7560, 0) AS value)
FROM cards
