WITH members AS (
    SELECT id, state,
        [try_cast(diff_stats AS JSON)->p
            FOR p IN ['$.linesAdded', '$.linesDeleted', '$.filesChanged']]
            AS sent,
        [IF(json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(round(try_cast(m AS DOUBLE)) AS INT), NULL) FOR m IN sent] AS numbers
    FROM vcs_pull_requests
)
SELECT id, state.category AS state_category, state.detail AS state_detail,
    numbers[1] AS lines_added, numbers[2] AS lines_deleted, numbers[3] AS files_changed,
    CAST(len([m FOR m IN sent IF json_type(m) != 'NULL']) - list_count(numbers) AS INT)
        AS bad_fields
FROM members
