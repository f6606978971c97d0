SELECT 'deployment' AS model, b.id AS source_row_id, 'transformed_build|' || b.uid AS id,
    b.status.category AS status_category, b.started_at AS happened_at, b.origin
FROM cicd_builds b JOIN entities p ON p.model = 'cicd_Pipeline' AND p.id = b.pipeline_id
WHERE contains(p.name, 'deploy')
UNION ALL
SELECT 'incident', id, source || '|' || uid, status.category, created_at, origin
FROM tms_tasks
WHERE type.detail = 'Incident'
