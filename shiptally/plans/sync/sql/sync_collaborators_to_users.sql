-- uses: typed_records
SELECT DISTINCT ON (1) split_part(stream, '__', 2) || '|' || text['login'] AS id,
    text['login'] AS uid, split_part(stream, '__', 2) AS source, text['html_url'] AS url,
    CASE lower(text['type']) WHEN 'user' THEN 'User' WHEN 'bot' THEN 'Bot'
        WHEN 'organization' THEN 'Organization' ELSE 'Custom' END AS type_category,
    text['type'] AS type_detail, split_part(stream, '__', 1) AS origin
FROM typed_records
WHERE kind = 'collaborators' AND recency = 1 AND text['login'] != ''
ORDER BY emitted_at DESC, line_id DESC
