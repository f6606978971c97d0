WITH summary AS (
    SELECT count(*) FILTER (merged_at < '2025-07-01') AS merged,
        avg(nullif(len(reviews), 0)) FILTER (merged_at < '2025-07-01') AS avg_reviews,
        avg(epoch_us(merged_at) - epoch_us(created_at)) / 1e6 AS cycle_seconds
    FROM vcs_pull_requests
    WHERE merged_at >= '2025-05-31'
), split AS (
    SELECT *, abs(cycle_seconds) AS s,
        [CAST(sign(cycle_seconds) * floor(n) AS BIGINT)
            FOR n IN [s / 31104000, s % 31104000 / 2592000,
            s % 2592000 / 86400, s % 86400 / 3600, s % 3600 / 60, s % 60 + 0.5]] AS amounts,
        ['years', 'months', 'days', 'hours', 'minutes', 'seconds'] AS units
    FROM summary
)
SELECT merged, avg_reviews, cycle_seconds,
    coalesce(array_to_string(
        [amounts[i] || ' ' || units[i] FOR i IN range(1, 7) IF amounts[i] != 0], ' '), '')
            AS cycle_text
FROM split
