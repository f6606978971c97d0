-- uses: incident_impacts
SELECT DISTINCT ON (incident_id, i.application_id) incident_id, i.application_id,
    d.id AS deployment_id, (epoch_us(created_at) - epoch_us(started_at)) / 60e6 AS minutes_since
FROM incident_impacts i
LEFT JOIN cicd_deployments d
    ON d.application_id = i.application_id AND d.env.category = 'Prod' AND started_at <= created_at
ORDER BY started_at DESC, d.id DESC
