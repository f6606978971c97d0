SELECT u.uid AS author_uid, count(*) AS merged
FROM vcs_pull_requests p LEFT JOIN entities u ON u.model = 'vcs_User' AND u.id = p.author_id
WHERE merged_at >= '2025-05-31' AND merged_at < '2025-07-01'
GROUP BY ALL
