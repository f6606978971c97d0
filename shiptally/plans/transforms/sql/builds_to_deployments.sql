WITH derived AS (
    SELECT DISTINCT ON (b.uid) 'transformed_build|' || b.uid AS id, b.uid,
        'transformed_build' AS source, b.id AS build_id, b.status, b.started_at, b.ended_at,
        b.origin, TIMESTAMPTZ '2025-06-30 12:00:00+00' AS refreshed_at
    FROM cicd_builds b JOIN entities p ON p.model = 'cicd_Pipeline' AND p.id = b.pipeline_id
    WHERE contains(p.name, 'deploy')
        AND b.refreshed_at > (SELECT coalesce(max(refreshed_at), 'epoch') FROM cicd_deployments)
    ORDER BY b.refreshed_at DESC, b.id DESC
)
SELECT id, uid, source, application_id, build_id, env.category AS env_category,
    status.category AS status_category, started_at, ended_at, origin, refreshed_at
FROM (FROM derived UNION ALL BY NAME FROM cicd_deployments ANTI JOIN derived USING (id))
