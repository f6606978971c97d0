WITH members AS (
    -- DuckDB writes \u escapes in upper case, and JSON text here has them in lower case.
    SELECT id, status,
        [array_to_string([IF(starts_with(piece, '\u'), lower(piece), piece)
            FOR piece IN regexp_extract_all(
                try_cast(device_info AS JSON)->('$.' || name), '\\u....|\\.|[^\\]+')], '')
            FOR name IN ['name', 'os', 'browser', 'type']] AS device,
        [try_cast(result_stats AS JSON)->('$.' || name)
            FOR name IN ['failure', 'success', 'skipped', 'unknown', 'custom', 'total']] AS sent,
        [IF(json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(round(try_cast(m AS DOUBLE)) AS INT), NULL) FOR m IN sent] AS numbers
    FROM qa_test_executions
)
SELECT id, status.category AS status_category, numbers[1] AS stats_failure,
    numbers[2] AS stats_success, numbers[3] AS stats_skipped, numbers[4] AS stats_unknown,
    numbers[5] AS stats_custom, numbers[6] AS stats_total,
    device[1] AS device_name, device[2] AS device_os, device[3] AS device_browser,
    device[4] AS device_type
FROM members
