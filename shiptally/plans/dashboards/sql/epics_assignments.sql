-- uses: epic_work_assignments
SELECT epic_name, user_name, count(*) AS assignments
FROM epic_work_assignments
WHERE in_progress AND user_name IS NOT NULL
GROUP BY ALL
