-- uses: endpoint_variables
WITH posts AS (
    SELECT DISTINCT post_id, received_at, endpoint,
        IF(starts_with(endpoint, 'delete_'), 'delete_', endpoint) AS listed_as,
        IF(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS doc
    FROM api_posts
), sent AS (
    SELECT post_id, name, required, type, coalesce(json_type(doc, '$.' || name), 'NULL') AS found,
        json_extract_string(doc, '$.' || name) AS text
    FROM posts JOIN endpoint_variables v ON v.endpoint = listed_as
), faults AS (
    SELECT post_id,
        string_agg(name, ',' ORDER BY name) FILTER (required AND found = 'NULL') AS missing,
        string_agg(name, ',' ORDER BY name) FILTER (found != 'NULL' AND NOT CASE type
            WHEN '' THEN found = 'VARCHAR'
            WHEN 'b' THEN found = 'BOOLEAN'
            WHEN 'n' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'i' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INT) IS NOT NULL
            WHEN 't' THEN try_cast(text AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match(text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            ELSE true END) AS mistyped
    FROM sent
    GROUP BY post_id
)
SELECT p.post_id, received_at, endpoint, doc,
    CASE WHEN f.post_id IS NULL THEN 'unknown_endpoint'
        WHEN doc IS NULL THEN 'bad_body'
        WHEN missing IS NOT NULL THEN 'missing_variable'
        WHEN mistyped IS NOT NULL THEN 'bad_type'
        ELSE 'valid' END AS verdict,
    IF(doc IS NULL, NULL, coalesce(missing, mistyped)) AS variables
FROM posts p LEFT JOIN faults f ON f.post_id = p.post_id
