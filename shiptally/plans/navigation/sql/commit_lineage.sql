SELECT c.id AS commit_id, built.from_id AS artifact_id, d.id AS deployment_id, d.application_id,
    a.name AS application_name, d.env.category AS env_category,
    d.status.category AS status_category, d.started_at,
    (SELECT count(DISTINCT from_id) FROM entity_links
        WHERE model = 'ims_IncidentApplicationImpact' AND to_id = d.application_id)
        AS application_incidents
FROM vcs_commits c
JOIN entity_links built ON built.model = 'cicd_ArtifactCommitAssociation' AND built.to_id = c.id
JOIN entity_links sent ON sent.model = 'cicd_ArtifactDeployment' AND sent.from_id = built.from_id
JOIN cicd_deployments d ON d.id = sent.to_id
LEFT JOIN entities a ON a.model = 'compute_Application' AND a.id = d.application_id
