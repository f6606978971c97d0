-- uses: parsed_events
WITH named AS (
    SELECT event_id, received_at,
        {env: deploy_parts[3], status: deploy_status, ms: deploy_start_ms} AS rollout,
        unnest([
            {model: 'compute_Application', parts: [deploy_parts[2]]},
            ('cicd_Deployment', [deploy_parts[1], deploy_parts[4]]),
            ('cicd_Organization', artifact_parts[:2]),
            ('cicd_Repository', artifact_parts[:3]),
            ('cicd_Artifact', artifact_parts),
            ('cicd_ArtifactDeployment', artifact_parts || [deploy_parts[1], deploy_parts[4]]),
            ('cicd_Organization', run_parts[:2]),
            ('cicd_Pipeline', run_parts[:3]),
            ('cicd_Build', run_parts)]) AS r
    FROM parsed_events
    WHERE kind = 'CD' AND deploy_parts IS NOT NULL AND artifact_parts IS NOT NULL
        AND (run_uri IS NULL OR run_parts IS NOT NULL)
), merged AS (
    SELECT r.model, array_to_string(r.parts, '|') AS id,
        last(IF(r.model = 'cicd_Deployment', rollout, NULL) ORDER BY received_at, event_id)
            AS latest,
        count(DISTINCT event_id) AS events, max(received_at) AS refreshed_at
    FROM named
    WHERE r.parts IS NOT NULL
    GROUP BY 1, 2
)
SELECT model, id, latest.env, latest.status, CAST(epoch_ms(latest.ms) AS TIMESTAMPTZ) AS started_at,
    events, refreshed_at
FROM merged
