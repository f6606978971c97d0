-- uses: typed_records
SELECT stream, id, last(text['fields.name'] ORDER BY cursor, emitted_at, line_id) AS name,
    max(cursor) AS modified_at, max(run_started_at) AS last_seen_at
FROM typed_records
WHERE kind = 'repositories' AND usable
GROUP BY stream, id
