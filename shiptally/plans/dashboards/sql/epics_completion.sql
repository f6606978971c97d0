-- uses: epic_work
SELECT epic_name, sum(size) AS points, sum(done_size) AS done_points,
    sum(done_size) / nullif(sum(size), 0) AS completion
FROM epic_work
WHERE in_progress
GROUP BY epic_name
