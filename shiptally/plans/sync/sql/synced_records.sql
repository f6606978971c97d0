-- The records that the code host's stream tables hold, numbered from the oldest to the newest.
-- uses: typed_records
SELECT line_id, stream, kind, emitted_at, text, id, cursor,
    string_split(stream, '__')[1] AS connection, string_split(stream, '__')[2] AS source,
    row_number() OVER (ORDER BY cursor, emitted_at, line_id) AS newness
FROM typed_records
WHERE CASE WHEN kind IN ('branches', 'collaborators', 'labels') THEN recency = 1
    WHEN kind = 'repositories' THEN usable WHEN kind IN ('commits', 'pull_requests') THEN is_new END
QUALIFY kind NOT IN ('repositories', 'pull_requests') OR 1 = row_number() OVER (
    PARTITION BY stream, id ORDER BY cursor DESC, emitted_at DESC, line_id DESC)
