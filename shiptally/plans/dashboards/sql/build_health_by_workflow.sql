-- uses: named_builds
SELECT * REPLACE (avg_minutes + trunc(avg_minutes / 518400) * 7560 AS avg_minutes)
FROM (
    SELECT name AS pipeline_name, count(*) AS builds, count(*) FILTER (success = 0) AS unsuccessful,
        avg(success) AS reliability, avg(minutes) FILTER (created_at IS NOT NULL) AS avg_minutes,
        avg(steps) AS avg_steps, count(*) / count(DISTINCT [sunday]) AS builds_per_week
    FROM named_builds
    GROUP BY name)
