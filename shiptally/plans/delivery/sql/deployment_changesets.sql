WITH naming AS (
    SELECT d.id, d.env.category AS env_category, d.application_id, d.started_at, c.repository_id,
        max(c.created_at) AS newest, list(c.id) AS named_commits
    FROM cicd_deployments d
    JOIN entity_links shipped ON shipped.model = 'cicd_ArtifactDeployment' AND shipped.to_id = d.id
    JOIN entity_links built
        ON built.model = 'cicd_ArtifactCommitAssociation' AND built.from_id = shipped.from_id
    JOIN vcs_commits c ON c.id = built.to_id
    WHERE d.status.category = 'Success' AND env_category IS NOT NULL AND d.started_at IS NOT NULL
    GROUP BY ALL
)
SELECT env_category, c.id AS commit_id, c.repository_id, n.id AS deployment_id, application_id,
    CAST(started_at AS TIMESTAMPTZ) AS deployed_at, list_contains(named_commits, c.id) AS named
FROM naming n JOIN vcs_commits c ON c.repository_id = n.repository_id AND c.created_at <= newest
QUALIFY row_number() OVER (PARTITION BY env_category, c.id ORDER BY started_at, n.id) = 1
