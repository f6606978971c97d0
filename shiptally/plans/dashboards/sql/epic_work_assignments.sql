-- uses: epic_work
SELECT epic_name, in_progress, to_id, nullif(u.name, '') AS user_name,
    CAST(assigned_at AS DATE) - CAST(dayofweek(assigned_at) AS INT) AS week
FROM epic_work w
JOIN entity_links a ON a.model = 'tms_TaskAssignment' AND a.from_id = w.id
LEFT JOIN entities u ON u.model = 'tms_User' AND u.id = a.to_id
