-- uses: sprint_work, known_assignees
SELECT sprint_name, ended_on, sum(size * projects) AS points, sum(size) AS points_once,
    len(list_distinct(flatten(list(users)))) AS developers
FROM sprint_work
LEFT JOIN (SELECT id, list(user_id) AS users FROM known_assignees GROUP BY id) USING (id)
WHERE source = 'Jira'
GROUP BY 1, 2
