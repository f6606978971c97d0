-- uses: incident_impacts, lead_time_for_changes
WITH deployed AS (
    SELECT application_id, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS n,
        count(*) FILTER (status.category = 'Success') AS good
    FROM cicd_deployments WHERE env.category = 'Prod' GROUP BY ALL
), hit AS (
    SELECT application_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n,
        avg(hours) AS restore_hours
    FROM incident_impacts GROUP BY ALL
), changed AS (
    SELECT application_id, CAST(date_trunc('month', deployed_at) AS DATE) AS month,
        avg(lead_hours) AS lead_hours
    FROM lead_time_for_changes GROUP BY ALL
)
SELECT application_id, month, coalesce(deployed.n, 0) AS deployments,
    coalesce(good, 0) AS successful, coalesce(hit.n, 0) AS incidents,
    coalesce(hit.n, 0) / deployed.n AS failure_rate, restore_hours, lead_hours
FROM deployed
FULL JOIN hit USING (application_id, month)
LEFT JOIN changed USING (application_id, month)
WHERE application_id IS NOT NULL AND month IS NOT NULL
