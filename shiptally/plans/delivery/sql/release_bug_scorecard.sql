WITH work AS (
    SELECT l.to_id AS project_id, t.*
    FROM tms_tasks t
    JOIN entity_links l ON l.model = 'tms_TaskProjectRelationship' AND l.from_id = t.id
    WHERE l.to_id IS NOT NULL
), facts AS (
    SELECT project_id, r.ended_at AS placed_at, r.id AS release_id,
        IF(row_number() OVER (PARTITION BY project_id, w.id ORDER BY r.ended_at) = 1,
            epoch_us(r.ended_at) - epoch_us(w.created_at), NULL) / 3.6e9 AS lead
    FROM work w
    JOIN entity_links l ON l.model = 'tms_TaskReleaseRelationship' AND l.from_id = w.id
    JOIN entities r ON r.model = 'tms_Release' AND r.id = l.to_id
    WHERE r.ended_at <= TIMESTAMP '2025-06-30 12:00:00'
    UNION ALL BY NAME
    SELECT project_id, created_at AS placed_at, id AS bug_id,
        IF(status.category = 'Done',
            epoch_us(status_changed_at) - epoch_us(created_at), NULL) / 3.6e9 AS fix
    FROM work
    WHERE type.detail = 'Bug' AND created_at IS NOT NULL
)
SELECT project_id, CAST(date_trunc('month', placed_at) AS DATE) AS month,
    count(DISTINCT release_id) AS releases, count(DISTINCT bug_id) AS bugs,
    bugs / nullif(releases, 0) AS bugs_per_release,
    avg(lead) FILTER (lead >= 0) AS lead_hours, avg(fix) FILTER (fix >= 0) AS fix_hours
FROM facts
GROUP BY project_id, month
