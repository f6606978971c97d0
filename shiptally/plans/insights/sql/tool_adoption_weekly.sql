-- uses: valid_posts
WITH active AS (
    SELECT DISTINCT organization_id, tool_category, seat_user,
        CAST(used_at AS DATE) - CAST(dayofweek(used_at) AS INT) AS week
    FROM (
        SELECT seat_org AS organization_id, doc->>'$.data_tool.category' AS tool_category,
            seat_user,
            try_cast(doc->>'data_used_at' AS TIMESTAMPTZ) AS used_at
        FROM valid_posts WHERE endpoint = 'vcs_user_tool_usage')
), histories AS (
    SELECT *, list(week) OVER (PARTITION BY organization_id, tool_category, seat_user) AS weeks
    FROM active
)
SELECT organization_id, tool_category, week, count(*) AS active_users,
    count(*) FILTER (week = list_min(weeks)) AS new_users,
    count(*) FILTER (list_contains(weeks, week - 7)) AS retained_users
FROM histories
GROUP BY ALL
