-- uses: incident_impacts
SELECT application_id, CAST(moment AS DATE) - CAST(dayofweek(moment) AS INT) AS week,
    count(*) FILTER (is_deployment) AS deployments,
    count(*) FILTER (NOT is_deployment) AS incidents,
    incidents / nullif(deployments, 0) AS failure_rate
FROM (
    SELECT application_id, started_at AS moment, true AS is_deployment
    FROM cicd_deployments WHERE env.category = 'Prod'
    UNION ALL SELECT application_id, created_at, false FROM incident_impacts)
WHERE application_id IS NOT NULL AND moment IS NOT NULL
GROUP BY 1, 2
