-- uses: released_work, known_assignees
SELECT release_name, released_on, count(DISTINCT id) AS done_tasks,
    count(DISTINCT user_id) AS developers
FROM released_work LEFT JOIN known_assignees USING (id)
GROUP BY ALL
