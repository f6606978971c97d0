-- The records of all kinds, with each field that has its declared JSON type.
-- uses: parsed_lines
WITH members AS (
    SELECT *,
        map_from_entries([
            (p, IF(json_type(data, '$.' || p) = 'VARCHAR', data->>('$.' || p), NULL))
            FOR p IN ['repository', 'name', 'commit.sha', 'login', 'type', 'html_url',
                'fields.name',
                'title', 'state', 'updated_at', 'oid', 'org', 'repo', 'message', 'committer.date']
        ]) AS text,
        map_from_entries([
            (p, IF(json_type(data, '$.' || p) LIKE '%BIGINT',
                try_cast(data->>('$.' || p) AS BIGINT), NULL))
            FOR p IN ['id', 'fields.dateModified']
        ]) AS whole,
        text[IF(kind = 'commits', 'committer.date', 'updated_at')] AS moment
    FROM parsed_lines
    WHERE outcome = 'record'
)
SELECT line_id, stream, kind, run_started_at, emitted_at, text, whole['id'] AS id,
    IF(json_type(data, '$.protected') = 'BOOLEAN', (data->>'protected') = 'true', NULL)
        AS protected,
    IF(kind = 'commits', text['oid'], CAST(id AS VARCHAR)) AS key,
    CASE WHEN kind = 'repositories' THEN to_timestamp(whole['fields.dateModified'])
        WHEN regexp_full_match(moment,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN try_cast(moment AS TIMESTAMPTZ) END AS cursor,
    key IS NOT NULL AND cursor IS NOT NULL AS usable,
    usable AND cursor > coalesce(max(IF(usable, cursor, NULL)) OVER (runs
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), '-infinity') AS is_new,
    dense_rank() OVER (PARTITION BY stream ORDER BY run_started_at DESC) AS recency
FROM members
WINDOW runs AS (PARTITION BY stream ORDER BY run_started_at)
