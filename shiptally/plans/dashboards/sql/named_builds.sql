SELECT p.name, p.id IS NOT NULL AS is_known, b.created_at, b.status.category,
    CAST(b.created_at AS DATE) - CAST(dayofweek(b.created_at) AS INT) AS sunday,
    CAST(date_trunc('week', b.created_at) AS DATE) AS monday,
    IF(is_known, (epoch_us(b.ended_at) - epoch_us(b.started_at)) / 60e6, NULL) AS minutes,
    greatest(len(b.steps), 1) AS steps, IF(b.status.category = 'Success', 1, 0) AS success
FROM cicd_builds b LEFT JOIN entities p ON p.model = 'cicd_Pipeline' AND p.id = b.pipeline_id
