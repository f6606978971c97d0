-- uses: typed_records
SELECT line_id, stream, run_started_at, key AS oid, text['org'] AS org, text['repo'] AS repo,
    text['message'] AS message, cursor AS committed_at
FROM typed_records
WHERE kind = 'commits' AND is_new
