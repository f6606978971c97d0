WITH commits AS (
    SELECT r.parent_id AS organization_id, CAST(created_at AS DATE) AS day, author_id
    FROM vcs_commits c LEFT JOIN entities r ON r.model = 'vcs_Repository' AND r.id = c.repository_id
    WHERE created_at IS NOT NULL AND author_id IS NOT NULL
)
SELECT d.organization_id, d.day, count(*) AS commits, count(DISTINCT author_id) AS active_authors
FROM (SELECT DISTINCT organization_id, day FROM commits) d
JOIN commits c
    ON c.organization_id IS NOT DISTINCT
        FROM d.organization_id AND c.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
