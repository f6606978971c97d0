-- uses: typed_records
SELECT stream, text['repository'] AS repository, text['name'] AS name,
    text['commit.sha'] AS commit_sha, protected,
    count(*) FILTER (recency = 2) AS old_count, count(*) FILTER (recency = 1) AS new_count
FROM typed_records
WHERE kind = 'branches'
GROUP BY ALL
HAVING old_count != new_count
