WITH entries AS (
    SELECT id, unnest(status_changelog) AS entry, generate_subscripts(status_changelog, 1) AS place
    FROM tms_tasks
    WHERE origin = 'myjirasrc'
)
SELECT id, entry.status.category AS stage_category, entry.status.detail AS stage_detail,
    lead(entry.changed_at, 1, epoch_ms(TIMESTAMP '2025-06-30 12:00:00'))
        OVER (PARTITION BY id ORDER BY entry.changed_at, place) - entry.changed_at AS ms
FROM entries
WHERE entry.changed_at IS NOT NULL
