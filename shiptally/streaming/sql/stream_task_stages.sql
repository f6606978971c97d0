-- uses: valid_posts
WITH latest AS (
    SELECT concat(doc->>'data_task_source', '|', doc->>'data_task_id') AS id,
        last(doc->'$.data_task_status_changelog[*]' ORDER BY seq) AS changelog
    FROM valid_posts WHERE endpoint = 'tms_task' GROUP BY id
), entries AS (
    SELECT id, place, entry, try_cast(entry->>'$.changedAt' AS BIGINT) AS ms
    FROM (SELECT id, unnest(changelog) AS entry, generate_subscripts(changelog, 1) AS place
        FROM latest)
    WHERE json_type(entry, '$.changedAt') LIKE '%BIGINT' AND ms IS NOT NULL
), visits AS (
    SELECT *, lead(ms) OVER (PARTITION BY id ORDER BY ms, place) AS next_ms FROM entries
)
SELECT id, entry->>'$.status.category' AS stage_category, entry->>'$.status.detail' AS stage_detail,
    count(*) AS visits,
    CAST(sum(coalesce(next_ms, epoch_ms(TIMESTAMP '2025-09-01')) - ms) AS BIGINT) AS duration_ms,
    bool_or(next_ms IS NULL) AS is_current
FROM visits
GROUP BY ALL
