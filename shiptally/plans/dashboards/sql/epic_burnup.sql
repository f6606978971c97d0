-- uses: epic_work, epic_work_assignments
WITH weeks AS (
    SELECT created_week AS week FROM epic_work
    UNION SELECT changed_week FROM epic_work WHERE is_done
    UNION SELECT week FROM epic_work_assignments
)
SELECT week,
    (SELECT coalesce(sum(size), 0) FROM epic_work WHERE created_week <= w.week) AS total_points,
    (SELECT coalesce(sum(done_size), 0) FROM epic_work WHERE changed_week <= w.week) AS done_points,
    (SELECT count(DISTINCT to_id) FROM epic_work_assignments a WHERE a.week = w.week) AS developers
FROM weeks w
WHERE week IS NOT NULL
