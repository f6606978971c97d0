SELECT r.name AS repository_name,
    CAST(merged_at AS DATE) - CAST(dayofweek(merged_at) AS INT) AS week, count(*) AS merged
FROM vcs_pull_requests p
LEFT JOIN entities r ON r.model = 'vcs_Repository' AND r.id = p.repository_id
WHERE merged_at >= '2025-05-31' AND merged_at < '2025-07-01'
GROUP BY ALL
