-- uses: epic_work_assignments
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_name) AS INT) AS position, user_name,
    count(*) AS assignments
FROM epic_work_assignments
WHERE user_name IS NOT NULL
GROUP BY user_name
QUALIFY position <= 3
