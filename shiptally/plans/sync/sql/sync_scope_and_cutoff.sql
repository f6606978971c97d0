-- uses: typed_records
SELECT text['org'] AS org, text['repo'] AS repo,
    CASE WHEN text['org'] IS NULL OR text['repo'] IS NULL OR cursor IS NULL THEN 'incomplete'
        WHEN text['org'] = 'sandbox' OR text['org'] || '/' || text['repo'] = 'vextrel/attic'
            THEN 'out_of_scope'
        WHEN cursor < run_started_at - INTERVAL 720 HOURS THEN 'too_old'
        ELSE 'kept' END AS outcome,
    count(*) AS records, count(DISTINCT key) AS commits
FROM typed_records
WHERE kind = 'commits'
GROUP BY 1, 2, 3
