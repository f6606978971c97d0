-- uses: connector_records
WITH issues AS (
    FROM connector_records
    WHERE kind = 'issues' AND text['key'] != ''
    QUALIFY recency = max(recency) OVER (PARTITION BY source, text['key'])
), statuses AS (
    SELECT connection, source, text['name'] AS name,
        arg_max_null(text['category'], recency) AS category
    FROM connector_records
    WHERE kind = 'workflow_statuses'
    GROUP BY ALL
), entries AS (
    SELECT connection, source, recency, unnest(log) AS entry, generate_subscripts(log, 1) AS place
    FROM (SELECT *, json_extract(data, '$.changelog[*]') AS log FROM issues)
), items AS (
    SELECT connection, source, recency, place, unnest(listed) AS item,
        generate_subscripts(listed, 1) AS item_place,
        try_cast(regexp_extract(entry->>'$.created',
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$')
            AS TIMESTAMPTZ) AS changed_at
    FROM (SELECT *, json_extract(entry, '$.items[*]') AS listed FROM entries)
), moves AS (
    SELECT *, IF(json_type(item, '$.to') = 'VARCHAR', item->>'$.to', NULL) AS name
    FROM items
    WHERE (item->>'$.field') = 'status' AND changed_at IS NOT NULL
), logs AS (
    SELECT recency, max(changed_at) AS last_at,
        list({category: category, detail: name, changed_at: changed_at}
            ORDER BY changed_at, place, item_place) AS log
    FROM moves LEFT JOIN statuses USING (connection, source, name)
    GROUP BY recency
)
SELECT i.source || '|' || i.text['key'] AS id, i.text['fields.summary'] AS name,
    i.text['fields.issuetype'] AS type_detail, s.category AS status_category,
    i.text['fields.status'] AS status_detail,
    IF(json_type(i.data, '$.fields.points') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast(i.data->>'$.fields.points' AS DOUBLE), NULL) AS points,
    i.time['fields.created'] AS created_at, i.time['fields.updated'] AS updated_at,
    last_at AS status_changed_at, coalesce(log, []) AS status_changelog,
    i.source || '|' || i.text['fields.epic'] AS epic_id,
    i.source || '|' || sprint.text['sprintId'] AS sprint_id, i.connection AS origin
FROM issues i
LEFT JOIN logs USING (recency)
LEFT JOIN statuses s
    ON s.connection = i.connection AND s.source = i.source AND s.name = i.text['fields.status']
LEFT JOIN connector_records sprint ON sprint.kind = 'sprint_issues'
    AND sprint.connection = i.connection AND sprint.source = i.source AND sprint.id = i.id
