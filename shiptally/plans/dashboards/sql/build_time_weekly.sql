-- 360 days are 518,400 minutes, and 5.25 days are 7,560.
-- uses: named_builds
SELECT name AS pipeline_name, monday AS week,
    avg(minutes) + trunc(avg(minutes) / 518400) * 7560 AS avg_minutes
FROM named_builds
WHERE is_known AND created_at IS NOT NULL
GROUP BY ALL
