-- uses: typed_records
SELECT DISTINCT ON (stream, id) stream, id, cursor AS updated_at, text['repository'] AS repository,
    text['title'] AS title, text['state'] AS state, line_id
FROM typed_records
WHERE kind = 'pull_requests' AND is_new
ORDER BY cursor DESC, emitted_at DESC, line_id DESC
