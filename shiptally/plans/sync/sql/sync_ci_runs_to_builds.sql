-- uses: connector_records
WITH runs AS (
    SELECT *, string_split(text['repository'], '/') AS pieces,
        source || '|' || pieces[1] || '|' || whole['workflow_id'] AS pipeline_id,
        IF(text['status'] = 'completed', text['conclusion'], text['status']) AS status_detail
    FROM connector_records
    WHERE kind = 'workflow_runs' AND len(pieces) = 2 AND NOT list_contains(pieces, '')
        AND pipeline_id IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY pipeline_id, id)
)
SELECT pipeline_id || '|' || r.id AS id, pipeline_id, w.text['name'] AS workflow_name,
    try_cast(r.whole['run_number'] AS INT) AS number,
    try_cast(r.whole['run_attempt'] AS INT) AS run_attempt,
    CASE WHEN status_detail = 'success' THEN 'Success'
        WHEN status_detail IN ('failure', 'timed_out') THEN 'Failed'
        WHEN status_detail = 'cancelled' THEN 'Canceled'
        WHEN status_detail = 'queued' THEN 'Queued'
        WHEN status_detail = 'in_progress' THEN 'Running' ELSE 'Unknown' END AS status_category,
    status_detail, r.time['created_at'] AS created_at, r.time['run_started_at'] AS started_at,
    IF(r.text['status'] = 'completed', r.time['updated_at'], NULL) AS ended_at,
    r.source || '|' || pieces[1] || '|' || pieces[2] || '|' || r.text['head_sha'] AS commit_id,
    r.connection AS origin
FROM runs r
LEFT JOIN connector_records w ON w.kind = 'workflows' AND w.connection = r.connection
    AND w.source = r.source AND w.whole['id'] = r.whole['workflow_id']
