SELECT a.from_id AS id, u.id AS user_id
FROM entity_links a JOIN entities u ON u.model = 'tms_User' AND u.id = a.to_id
WHERE a.model = 'tms_TaskAssignment'
