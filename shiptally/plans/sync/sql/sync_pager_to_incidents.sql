-- uses: connector_records
WITH incidents AS (
    SELECT *, text['priority.id'] AS priority_id
    FROM connector_records
    WHERE kind = 'incidents'
    QUALIFY recency = max(recency) OVER (PARTITION BY source, id)
), priorities AS (
    SELECT connection, source, id AS priority_id, arg_max_null(text['name'], recency) AS name
    FROM connector_records
    WHERE kind = 'priorities_resource'
    GROUP BY ALL
), logs AS (
    SELECT connection, source, text['incident.id'] AS id, count(*) AS events,
        min(time['created_at']) FILTER (text['type'] = 'acknowledge') AS acknowledged_at,
        arg_max({type: text['type'], moment: time['created_at']}, recency)
            FILTER (text['type'] IN ('trigger', 'acknowledge', 'resolve')) AS move
    FROM connector_records
    WHERE kind = 'incident_log_entries'
    GROUP BY connection, source, text['incident.id']
)
SELECT source || '|' || id AS id, text['title'] AS title, text['service'] AS application_id,
    name AS priority_detail,
    CASE move.type WHEN 'resolve' THEN 'Resolved' WHEN 'acknowledge' THEN 'Investigating'
        ELSE 'Created' END AS status_category,
    time['created_at'] AS created_at, acknowledged_at,
    IF(move.type = 'resolve', move.moment, NULL) AS resolved_at, coalesce(events, 0) AS events,
    connection AS origin
FROM incidents
LEFT JOIN priorities USING (connection, source, priority_id)
LEFT JOIN logs USING (connection, source, id)
