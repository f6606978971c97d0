-- uses: named_rows
SELECT model, id, min(received_at) AS created_at, max(received_at) AS refreshed_at,
    count(DISTINCT seq) AS posts
FROM named_rows
GROUP BY model, id
