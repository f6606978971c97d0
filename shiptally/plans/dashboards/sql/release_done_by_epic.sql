-- uses: released_work
SELECT release_name, released_on, epic_name, count(DISTINCT id) AS done_tasks
FROM released_work
GROUP BY ALL
