-- uses: valid_posts
SELECT run AS id, first(run_pipeline ORDER BY seq) AS pipeline_id,
    last(doc->>'$.run_status.category' ORDER BY seq) AS status_category,
    last(doc->>'$.run_status.detail' ORDER BY seq) AS status_detail,
    CAST(last(doc->>'run_start_time' ORDER BY seq) FILTER (endpoint != 'cicd_build') AS TIMESTAMPTZ)
        AS started_at,
    CAST(last(doc->>'run_end_time' ORDER BY seq) FILTER (endpoint != 'cicd_build') AS TIMESTAMPTZ)
        AS ended_at,
    last(origin ORDER BY seq) AS origin, max(received_at) AS refreshed_at
FROM valid_posts
WHERE starts_with(endpoint, 'cicd_build')
GROUP BY run
