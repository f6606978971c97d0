-- uses: exported_rows
SELECT table_name, model, count(*) FILTER (origin = 'demo-data') AS deleted,
    count(*) FILTER (origin IS DISTINCT FROM 'demo-data') AS kept
FROM exported_rows
GROUP BY ALL
