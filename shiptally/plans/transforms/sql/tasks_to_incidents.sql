WITH derived AS (
    SELECT DISTINCT ON (1) concat(source, '|', uid) AS id, uid, source, name AS title,
        IF(t.priority IS NULL, NULL, {category: 'Custom', detail: t.priority}) AS priority, status,
        created_at, origin, TIMESTAMPTZ '2025-06-30 12:00:00+00' AS refreshed_at
    FROM tms_tasks t
    WHERE type.detail = 'Incident'
        AND t.refreshed_at > (SELECT coalesce(max(refreshed_at), 'epoch') FROM ims_incidents)
    ORDER BY t.refreshed_at DESC, t.id DESC
)
SELECT id, uid, source, title, severity.category AS severity_category,
    priority.category AS priority_category, priority.detail AS priority_detail,
    status.category AS status_category, created_at, resolved_at, origin, refreshed_at
FROM (FROM derived UNION ALL BY NAME FROM ims_incidents ANTI JOIN derived USING (id))
