-- uses: sprint_work
SELECT sprint_name, ended_on, epic_name, sum(size * projects) AS points
    FROM sprint_work GROUP BY ALL
