WITH documents AS (
    SELECT *, try_cast(line AS JSON) AS doc,
        string_split(doc->>'$.record.stream', '__') AS pieces,
        IF(json_type(doc, '$.record.emitted_at') LIKE '%BIGINT',
            try_cast(doc->>'$.record.emitted_at' AS BIGINT), NULL) AS emitted
    FROM sync_lines
)
SELECT line_id, origin, run_started_at,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
        WHEN json_type(doc, '$.type') = 'VARCHAR' AND (doc->>'type') != 'RECORD' THEN 'control'
        WHEN (doc->>'type') = 'RECORD' AND json_type(doc, '$.record.data') = 'OBJECT'
            AND emitted IS NOT NULL AND json_type(doc, '$.record.stream') = 'VARCHAR'
            AND len(pieces) = 3 AND NOT list_contains(pieces, '') THEN 'record'
        ELSE 'invalid' END AS outcome,
    IF(outcome = 'record', doc->>'$.record.stream', NULL) AS stream,
    IF(outcome = 'record', pieces[3], NULL) AS kind,
    IF(outcome = 'record', emitted, NULL) AS emitted_at,
    doc->'$.record.data' AS data
FROM documents
