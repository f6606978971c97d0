SELECT application_id, CAST(started_at AS DATE) - CAST(dayofweek(started_at) AS INT) AS week,
    count(*) AS deployments, count(DISTINCT CAST(started_at AS DATE)) AS deploy_days
FROM cicd_deployments
WHERE env.category = 'Prod' AND status.category = 'Success' AND started_at IS NOT NULL
GROUP BY ALL
