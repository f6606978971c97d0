-- uses: valid_posts
WITH requests AS (
    SELECT arg_min(code_org, seq) AS organization_id,
        arg_min(concat(doc->>'data_pull_request_source', '|', doc->>'data_pull_request_author'),
            seq) AS author,
        arg_max(doc, seq) AS last,
        CAST(last->>'data_pull_request_create_time' AS TIMESTAMPTZ) AS created_at,
        CAST(last->>'data_pull_request_merge_time' AS TIMESTAMPTZ) AS merged_at
    FROM valid_posts
    WHERE endpoint = 'vcs_pull_request'
    GROUP BY pull
), uses AS (
    SELECT seat_user, try_cast(doc->>'data_used_at' AS TIMESTAMPTZ) AS used_at
    FROM valid_posts
    WHERE endpoint = 'vcs_user_tool_usage' AND (doc->>'$.data_tool.category') = 'CodeAssistant'
), merged AS (
    SELECT *, EXISTS (
        FROM uses
        WHERE seat_user = author AND used_at BETWEEN merged_at - INTERVAL 720 HOUR AND merged_at
    ) AS assisted
    FROM requests
    WHERE (last->>'$.data_pull_request_state.category') = 'Merged'
)
SELECT organization_id, CAST(merged_at AS DATE) - CAST(dayofweek(merged_at) AS INT) AS week,
    assisted, count(*) AS pull_requests, count(DISTINCT author) AS authors,
    avg(epoch_us(merged_at) - epoch_us(created_at)) / 3.6e9 AS avg_cycle_hours
FROM merged
GROUP BY ALL
