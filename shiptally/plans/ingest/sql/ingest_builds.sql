-- Ordering by IF(overwrites, seq, -seq) puts last the last overwrite, or else the creation.
-- uses: valid_posts
WITH history AS (
    SELECT 0 AS seq, id, uid, pipeline_id, status.category, status.detail, created_at, started_at,
        ended_at, origin, refreshed_at, false AS sets_status, false AS sets_times
    FROM cicd_builds
    UNION ALL BY NAME
    SELECT seq, run AS id, doc->>'data_run_id' AS uid, run_pipeline AS pipeline_id,
        starts_with(endpoint, 'cicd_build') AS sets_status,
        endpoint = 'cicd_build_with_start_end' AS sets_times,
        IF(sets_status, doc->>'$.run_status.category', NULL) AS category,
        IF(sets_status, doc->>'$.run_status.detail', NULL) AS detail,
        CAST(IF(sets_times, doc->>'run_start_time', NULL) AS TIMESTAMPTZ) AS started_at,
        CAST(IF(sets_times, doc->>'run_end_time', NULL) AS TIMESTAMPTZ) AS ended_at,
        IF(endpoint = 'cicd_artifact_with_build', NULL, origin) AS origin,
        received_at AS refreshed_at
    FROM valid_posts
    WHERE regexp_full_match(endpoint, 'cicd_(build.*|.*_with_build)')
)
SELECT id, first(uid ORDER BY seq) AS uid, first(pipeline_id ORDER BY seq) AS pipeline_id,
    last(category ORDER BY IF(sets_status, seq, -seq)) AS status_category,
    last(detail ORDER BY IF(sets_status, seq, -seq)) AS status_detail,
    first(created_at ORDER BY seq) AS created_at,
    last(started_at ORDER BY IF(sets_times, seq, -seq)) AS started_at,
    last(ended_at ORDER BY IF(sets_times, seq, -seq)) AS ended_at,
    last(origin ORDER BY IF(sets_status, seq, -seq)) AS origin,
    last(refreshed_at ORDER BY seq) AS refreshed_at
FROM history
GROUP BY id
