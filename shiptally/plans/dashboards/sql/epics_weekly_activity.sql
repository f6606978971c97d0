-- uses: epic_work, epic_work_assignments
SELECT epic_name, week, count(DISTINCT to_id) AS developers, sum(size) AS done_points
FROM (
    SELECT epic_name, week, to_id, 0 AS size FROM epic_work_assignments WHERE in_progress
    UNION ALL SELECT epic_name, changed_week, NULL, size FROM epic_work
        WHERE in_progress AND is_done)
GROUP BY ALL
