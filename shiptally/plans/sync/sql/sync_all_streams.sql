-- uses: typed_records
WITH judged AS (
    SELECT *,
        CASE WHEN kind IN ('branches', 'collaborators', 'labels') THEN 'overwrite'
            WHEN kind = 'repositories' THEN 'snapshot_dedup'
            WHEN kind = 'pull_requests' THEN 'append_dedup'
            WHEN kind = 'commits' THEN 'append' END AS mode,
        CASE mode WHEN 'overwrite' THEN true WHEN 'snapshot_dedup' THEN usable
            ELSE is_new END AS taken
    FROM typed_records
), runs AS (
    SELECT stream, run_started_at, mode, count(*) AS records, count(*) FILTER (taken) AS accepted
    FROM judged WHERE mode IS NOT NULL GROUP BY ALL
)
SELECT r.*,
    CASE r.mode WHEN 'overwrite' THEN r.accepted WHEN 'append' THEN count(j.line_id)
        ELSE count(DISTINCT j.key) END AS rows_after,
    IF(r.mode LIKE 'append%', max(j.cursor), NULL) AS cursor_after
FROM runs r
LEFT JOIN judged j ON j.taken AND j.stream = r.stream AND j.run_started_at <= r.run_started_at
GROUP BY 1, 2, 3, 4, 5
