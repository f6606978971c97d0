-- The synced records of the tracker, CI and paging connectors, with their typed fields by path.
-- uses: parsed_lines
-- reads: connector_lines as sync_lines
WITH members AS (
    SELECT line_id, stream, kind, run_started_at, emitted_at, data,
        string_split(stream, '__')[1] AS connection, string_split(stream, '__')[2] AS source,
        map_from_entries([
            (p, IF(json_type(data, '$.' || p) = 'VARCHAR', data->>('$.' || p), NULL))
            FOR p IN ['id', 'key', 'name', 'category', 'sprintId', 'fields.summary', 'fields.epic',
                'fields.issuetype', 'fields.status', 'repository', 'head_sha', 'status',
                'conclusion', 'title', 'service', 'priority.id', 'incident.id', 'type']
        ]) AS text,
        map_from_entries([
            (p, IF(json_type(data, '$.' || p) LIKE '%BIGINT',
                try_cast(data->>('$.' || p) AS BIGINT), NULL))
            FOR p IN ['id', 'workflow_id', 'run_number', 'run_attempt']
        ]) AS whole,
        map_from_entries([
            (p, try_cast(regexp_extract(data->>('$.' || p),
                '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$')
                AS TIMESTAMPTZ))
            FOR p IN ['fields.created', 'fields.updated', 'created_at', 'updated_at',
                'run_started_at']
        ]) AS time
    FROM parsed_lines
    WHERE outcome = 'record'
), keyed AS (
    SELECT *, kind IN ('workflows', 'workflow_runs') AS is_ci,
        kind IN ('sprints', 'workflow_statuses', 'users', 'priorities_resource') AS is_snapshot,
        IF(is_ci, CAST(whole['id'] AS VARCHAR), text['id']) AS id,
        CASE WHEN is_snapshot THEN NULL WHEN is_ci THEN time['updated_at']
            WHEN kind LIKE 'incident%' THEN time['created_at']
            ELSE time['fields.updated'] END AS cursor
    FROM members
), accepted AS (
    SELECT *, row_number() OVER (ORDER BY cursor, emitted_at, line_id) AS recency
    FROM keyed
    WHERE is_snapshot OR id IS NOT NULL AND cursor IS NOT NULL
    QUALIFY IF(is_snapshot, run_started_at = max(run_started_at) OVER (PARTITION BY stream),
        cursor > coalesce(max(cursor) OVER (PARTITION BY stream ORDER BY run_started_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), '-infinity'))
)
SELECT connection, source, kind, id, recency, data, text, whole, time,
    line_id, stream, emitted_at, cursor
FROM accepted
QUALIFY is_snapshot OR recency = max(recency) OVER (PARTITION BY stream, id)
