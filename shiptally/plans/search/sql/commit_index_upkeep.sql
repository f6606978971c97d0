-- Phrases are found by scanning the messages of each stage.
-- uses: synced_records
WITH sent AS (
    SELECT DISTINCT ON (commit_id)
        concat_ws('|', source, text['org'], text['repo'], text['oid']) AS commit_id,
        text['message'] AS message, connection AS origin
    FROM synced_records
    WHERE kind = 'commits' AND text['org'] != '' AND text['repo'] != '' AND text['oid'] != ''
    ORDER BY newness DESC
), synced AS (
    SELECT * FROM sent
    UNION ALL SELECT id, message, origin FROM vcs_commits WHERE id NOT IN (SELECT commit_id FROM sent)
), messages AS (
    SELECT stage, id, regexp_extract_all(lower(message), '[\p{L}\p{M}\p{Nd}]+') AS terms
    FROM (
        SELECT 'stored' AS stage, id, message FROM vcs_commits
        UNION ALL SELECT 'synced', commit_id, message FROM synced
        UNION ALL SELECT 'purged', commit_id, message FROM synced
        WHERE origin IS DISTINCT FROM 'demo-data'
    )
), phrases AS (
    SELECT phrase, regexp_extract_all(lower(phrase), '[a-z]+') AS wanted
    FROM unnest(['fix cache', 'cache cache', 'in the cache', 'Session TOKEN', 'retry_count',
        'qqqq cache']) p(phrase)
), found AS (
    SELECT stage, phrase, id AS commit_id,
        len([n FOR n IN range(len(terms)) IF terms[n + 1:n + len(wanted)] = wanted]) AS hits,
        hits / (1 + ln(len(terms))) AS score
    FROM messages JOIN phrases ON list_has_all(terms, wanted)
)
SELECT *, row_number() OVER (PARTITION BY stage, phrase ORDER BY score DESC, commit_id) AS place
FROM found
WHERE hits > 0
