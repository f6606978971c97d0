-- uses: valid_posts
WITH definitions AS (
    SELECT DISTINCT ON (definition_id) * FROM (
        SELECT seq, doc->>'data_uid' AS definition_id, doc->>'data_name' AS definition_name,
            doc->>'$.data_value_type.category' AS value_type
        FROM valid_posts WHERE endpoint = 'metrics_definition'
        UNION ALL
        SELECT seq, doc->>'data_definition', NULL, NULL
        FROM valid_posts WHERE endpoint = 'metrics_value')
    ORDER BY seq
), mentions AS (
    SELECT seq, doc->>'data_definition' AS definition, doc->>'data_uid' AS uid,
        doc->>'data_value' AS value,
        try_cast(doc->>'data_computedAt' AS TIMESTAMPTZ) AS computed_at,
        origin, NULL AS tag_id
    FROM valid_posts WHERE endpoint = 'metrics_value'
    UNION ALL
    SELECT -seq, doc->>'data_value_definition_uid', doc->>'data_value_uid', NULL, NULL, NULL,
        doc->>'data_tag_id'
    FROM valid_posts WHERE endpoint = 'metrics_value_tag'
), merged AS (
    SELECT definition || '|' || uid AS id, last(definition ORDER BY seq) AS definition_id,
        last(COLUMNS('^value$|^computed_at$|^origin$') ORDER BY seq),
        list_sort(list_distinct(list(tag_id))) AS tag_ids
    FROM mentions
    GROUP BY id
)
SELECT id, definition_id, definition_name, value_type, value, computed_at, origin, tag_ids
FROM merged LEFT JOIN definitions USING (definition_id)
