SELECT b.id, b.status.category AS status_category,
    IF(p.id IS NULL, NULL, {id: p.id, name: p.name,
        organization: IF(o.id IS NULL, NULL, {id: o.id, uid: o.uid, source: o.source})}) AS workflow
FROM cicd_builds b
LEFT JOIN entities p ON p.model = 'cicd_Pipeline' AND p.id = b.pipeline_id
LEFT JOIN entities o ON o.model = 'cicd_Organization' AND o.id = p.parent_id
