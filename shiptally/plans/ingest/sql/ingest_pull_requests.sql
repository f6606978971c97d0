-- uses: valid_posts
WITH history AS (
    SELECT 0 AS seq, false AS is_own, id, number, state.category AS state_category, created_at,
        merged_at, author_id, merge_commit_id, [r.uid FOR r IN reviews] AS review_uids, origin,
        refreshed_at
    FROM vcs_pull_requests
    UNION ALL BY NAME
    SELECT seq, true AS is_own, pull AS id,
        doc->>'$.data_pull_request_state.category' AS state_category,
        try_cast(doc->>'data_pull_request_create_time' AS TIMESTAMPTZ) AS created_at,
        try_cast(doc->>'data_pull_request_merge_time' AS TIMESTAMPTZ) AS merged_at,
        concat(doc->>'data_pull_request_source', '|', doc->>'data_pull_request_author')
            AS author_id,
        sha AS merge_commit_id, origin, received_at AS refreshed_at
    FROM valid_posts
    WHERE endpoint = 'vcs_pull_request'
    UNION ALL BY NAME
    SELECT seq, false AS is_own, pull AS id, origin, received_at AS refreshed_at,
        IF(endpoint LIKE '%review', [doc->>'data_review_id'], NULL) AS review_uids,
        CAST(IF(endpoint LIKE '%commit', doc->>'data_pull_request_number', NULL) AS INT) AS number
    FROM valid_posts
    WHERE endpoint IN ('vcs_pull_request_review', 'vcs_pull_request_commit')
)
SELECT id, first(number ORDER BY seq) AS number,
    last(COLUMNS('^state_category$|^created_at$|^merged_at$') ORDER BY IF(is_own, seq, -seq)),
    first(COLUMNS('^author_id$|^merge_commit_id$') ORDER BY seq),
    len(list_distinct(flatten(list(review_uids)))) AS reviews,
    last(origin ORDER BY IF(is_own, seq, -seq)) AS origin,
    last(refreshed_at ORDER BY seq) AS refreshed_at
FROM history
GROUP BY id
