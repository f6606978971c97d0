-- Each stored task, and each post that overwrites or creates one.
-- uses: valid_posts
SELECT 0 AS seq, id, name, epic_id, type.detail AS type_detail, status.category AS status_category,
    CAST(points AS DOUBLE) AS points, priority, created_at, updated_at,
    CAST(len(status_changelog) AS INT) AS changelog_entries, origin, refreshed_at
FROM tms_tasks
UNION ALL
SELECT seq, concat(doc->>'data_task_source', '|', doc->>'data_task_id'), NULL, NULL,
    doc->>'$.data_task_type.detail', doc->>'$.data_task_status.category',
    try_cast(doc->>'data_task_points' AS DOUBLE), doc->>'data_task_priority',
    try_cast(doc->>'data_task_created_at' AS TIMESTAMPTZ),
    try_cast(doc->>'data_task_updated_at' AS TIMESTAMPTZ),
    IF(json_type(doc->'data_task_status_changelog') = 'ARRAY',
        CAST(json_array_length(doc->'data_task_status_changelog') AS INT), NULL),
    origin, received_at
FROM valid_posts
WHERE endpoint = 'tms_task'
