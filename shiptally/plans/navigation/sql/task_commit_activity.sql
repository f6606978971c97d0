WITH mentions AS (
    SELECT DISTINCT id, created_at, unnest(regexp_extract_all(message, '[A-Z0-9]+-[0-9]+')) AS uid
    FROM vcs_commits
)
SELECT t.id AS task_id, count(*) AS commits, min(m.created_at) AS first_commit_at,
    max(m.created_at) AS last_commit_at
FROM tms_tasks t JOIN mentions m USING (uid)
GROUP BY t.id
