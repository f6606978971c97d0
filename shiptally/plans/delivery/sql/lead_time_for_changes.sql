WITH carried AS (
    SELECT built.to_id AS merge_commit_id, d.*
    FROM entity_links built
    JOIN entity_links sent
        ON sent.model = 'cicd_ArtifactDeployment' AND sent.from_id = built.from_id
    JOIN cicd_deployments d ON d.id = sent.to_id
    WHERE built.model = 'cicd_ArtifactCommitAssociation'
        AND d.env.category = 'Prod' AND d.status.category = 'Success' AND d.started_at IS NOT NULL
)
SELECT DISTINCT ON (p.id) p.id AS pull_request_id, d.id AS deployment_id, d.application_id,
    d.started_at AS deployed_at,
    (epoch_us(d.started_at) - epoch_us(merged_at)) / 3600e6 AS lead_hours
FROM vcs_pull_requests p LEFT JOIN carried d USING (merge_commit_id)
WHERE merged_at IS NOT NULL
ORDER BY d.started_at, d.id
