SELECT pipeline_id, step.name AS step_name, count(*) AS runs,
    count(*) FILTER (step.status_category = 'Failed') AS failures, failures / runs AS failure_rate
FROM (SELECT pipeline_id, unnest(steps) AS step FROM cicd_builds)
WHERE step.name IS NOT NULL
GROUP BY 1, 2
