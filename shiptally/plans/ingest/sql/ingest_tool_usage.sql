-- uses: valid_posts
WITH seats AS (
    SELECT seat AS seat_id,
        CAST(last(doc->>'data_inactive' ORDER BY seq) AS BOOLEAN) AS seat_inactive,
        CAST(last(doc->>'data_started_at' ORDER BY seq) AS TIMESTAMPTZ) AS seat_started_at
    FROM valid_posts WHERE endpoint = 'vcs_user_tool' GROUP BY seat
), uses AS (
    SELECT concat(seat, '|', epoch_us(try_cast(doc->>'data_used_at' AS TIMESTAMPTZ)) // 1000) AS id,
        first(seat ORDER BY seq) AS seat_id,
        first(doc->>'$.data_tool.category' ORDER BY seq) AS tool_category,
        CAST(first(doc->>'data_used_at' ORDER BY seq) AS TIMESTAMPTZ) AS used_at,
        CAST(last(doc->>'data_recorded_at' ORDER BY seq) AS TIMESTAMPTZ) AS recorded_at,
        last(origin ORDER BY seq) AS origin
    FROM valid_posts WHERE endpoint = 'vcs_user_tool_usage' GROUP BY id
)
SELECT * FROM uses LEFT JOIN seats USING (seat_id)
