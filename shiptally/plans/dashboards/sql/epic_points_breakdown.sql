-- uses: epic_work
SELECT *, done_points / nullif(points, 0) AS completion
FROM (
    SELECT 'status' AS dimension, status_detail AS label, sum(size) AS points,
        sum(done_size) AS done_points
    FROM epic_work GROUP BY status_detail
    UNION ALL SELECT 'type', type_detail, sum(size), sum(done_size)
        FROM epic_work GROUP BY type_detail
    UNION ALL SELECT 'total', NULL, coalesce(sum(size), 0), coalesce(sum(done_size), 0)
        FROM epic_work)
