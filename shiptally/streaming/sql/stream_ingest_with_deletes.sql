-- Ids are doubled to tell the feeds apart. A life starts with the first write after a removal.
-- uses: both_post_feeds, valid_posts, named_rows
-- reads: both_post_feeds as api_posts
WITH RECURSIVE writes AS (
    SELECT seq, received_at, model, id, lower(replace(model, '_', '')) AS spelling,
        spelling = replace(regexp_replace(endpoint, '_(with_.*|from_run)$', ''), '_', '') AS sets,
        IF(NOT sets AND (regexp_matches(endpoint, '^(metrics|survey|vcs_user_tool)')
            OR model = 'vcs_Commit' AND endpoint != 'vcs_pull_request'
            OR model = 'cicd_Build' AND endpoint = 'cicd_artifact_with_build'),
            NULL, origin) AS origin
    FROM named_rows
), deletes AS (
    SELECT seq, replace(endpoint[8:], '_', '') AS spelling, origin
    FROM valid_posts
    WHERE starts_with(endpoint, 'delete_')
), fatal AS (
    SELECT model, id, seq, sets, (
        SELECT min(d.seq) FROM deletes d
        WHERE d.spelling = w.spelling AND d.origin = w.origin AND d.seq > w.seq) AS removed
    FROM writes w
    QUALIFY removed < coalesce(min(IF(sets, seq, NULL)) OVER (PARTITION BY model, id ORDER BY seq
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), removed + 1)
), lives AS (
    SELECT model, id, min(seq) AS born FROM writes GROUP BY ALL
    UNION ALL
    SELECT model, id, (
        SELECT min(seq) FROM writes w WHERE w.model = e.model AND w.id = e.id AND w.seq > removed)
    FROM (
        SELECT model, id, min(removed) AS removed
        FROM lives JOIN fatal USING (model, id)
        WHERE seq = born OR sets AND seq > born
        GROUP BY ALL) e
)
SELECT model, id, arg_max_null(origin, seq) FILTER (sets OR seq = born) AS origin,
    CAST(min(received_at) AS TIMESTAMPTZ) AS inserted_at,
    CAST(max(received_at) AS TIMESTAMPTZ) AS refreshed_at
FROM writes
JOIN (SELECT model, id, max(born) AS born FROM lives GROUP BY ALL HAVING count(born) = count(*))
    USING (model, id)
WHERE seq >= born
GROUP BY model, id
