WITH entries AS (
    SELECT id, unnest(status_changelog) AS entry, generate_subscripts(status_changelog, 1) AS place
    FROM tms_tasks
), arrivals AS (
    SELECT id, place, entry.changed_at, entry.status.category AS category
    FROM entries
    WHERE entry.changed_at IS NOT NULL
    WINDOW log AS (PARTITION BY id ORDER BY entry.changed_at, place)
    QUALIFY row_number() OVER log = 1 OR category IS DISTINCT FROM lag(category) OVER log
), stays AS (
    SELECT category, CAST(epoch_ms(changed_at) AS DATE) AS since,
        lead(since) OVER (PARTITION BY id ORDER BY changed_at, place) AS until
    FROM arrivals
), days AS (
    SELECT category, CAST(unnest(
        generate_series(min(since), (SELECT max(since) FROM stays), INTERVAL 1 DAY)) AS DATE) AS day
    FROM stays
    GROUP BY category
)
SELECT d.category, day, count(*) FILTER (since = day) AS entered,
    count(*) FILTER (until = day) AS exited,
    count(*) FILTER (since <= day AND coalesce(until > day, true)) AS tasks
FROM days d JOIN stays s ON s.category IS NOT DISTINCT FROM d.category
GROUP BY ALL
