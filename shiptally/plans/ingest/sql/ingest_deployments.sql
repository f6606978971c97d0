-- uses: valid_posts
WITH history AS (
    SELECT 0 AS seq, 0 AS precedence, id, application_id, build_id, env.category AS env_category,
        status.category AS status_category, started_at, ended_at, origin, refreshed_at
    FROM cicd_deployments
    UNION ALL
    SELECT seq, seq, deploy, doc->>'compute_Application',
        IF(endpoint = 'cicd_deployment', NULL, run), doc->>'$.env.category',
        doc->>'$.status.category', try_cast(doc->>'deploy_start_time' AS TIMESTAMPTZ),
        try_cast(doc->>'deploy_end_time' AS TIMESTAMPTZ), origin, received_at
    FROM valid_posts
    WHERE starts_with(endpoint, 'cicd_deployment')
    UNION ALL
    SELECT seq, -seq, deploy, NULL, NULL, NULL, NULL, NULL, NULL, origin, received_at
    FROM valid_posts
    WHERE endpoint = 'cicd_artifact_deployment'
)
SELECT id, last(application_id ORDER BY precedence) AS application_id,
    first(build_id ORDER BY seq) AS build_id,
    last(COLUMNS('_category$|^started_at$|^ended_at$|^origin$') ORDER BY precedence),
    last(refreshed_at ORDER BY seq) AS refreshed_at
FROM history
GROUP BY id
