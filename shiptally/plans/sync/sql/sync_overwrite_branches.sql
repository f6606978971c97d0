-- uses: typed_records
SELECT line_id, stream, run_started_at, text['repository'] AS repository, text['name'] AS name,
    text['commit.sha'] AS commit_sha, protected
FROM typed_records
WHERE kind = 'branches' AND recency = 1
