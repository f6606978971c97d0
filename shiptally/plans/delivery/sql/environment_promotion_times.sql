WITH arrivals AS (
    SELECT from_id, application_id, d.env.category AS env_name, min(started_at) AS arrived_at
    FROM entity_links l JOIN cicd_deployments d ON d.id = l.to_id
    WHERE l.model = 'cicd_ArtifactDeployment' AND d.status.category = 'Success'
        AND from_id IS NOT NULL AND application_id IS NOT NULL AND d.env.category IS NOT NULL
        AND started_at IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY from_id, application_id ORDER BY arrived_at, env_name) AS n
    FROM arrivals
)
SELECT application_id, a.env_name AS from_env, b.env_name AS to_env, count(*) AS promotions,
    avg(epoch_us(b.arrived_at) - epoch_us(a.arrived_at)) / 3600e6 AS avg_hours
FROM numbered a JOIN numbered b USING (from_id, application_id)
WHERE b.n = a.n + 1
GROUP BY ALL
