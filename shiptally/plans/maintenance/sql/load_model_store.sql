-- uses: exported_rows
SELECT table_name, model, origin, count(*) AS row_count, max(refreshed_at) AS last_refreshed_at
FROM exported_rows
GROUP BY ALL
