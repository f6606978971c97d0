SELECT i.id AS incident_id, l.to_id AS application_id, i.created_at,
    IF(resolved_at >= created_at, (epoch_us(resolved_at) - epoch_us(created_at)) / 3600e6, NULL)
        AS hours
FROM ims_incidents i
JOIN entity_links l ON l.model = 'ims_IncidentApplicationImpact' AND l.from_id = i.id
WHERE l.to_id IS NOT NULL
