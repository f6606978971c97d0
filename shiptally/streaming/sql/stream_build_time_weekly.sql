-- uses: parsed_events
WITH runs AS (
    SELECT *, received_at > epoch_ms(run_end_ms) + INTERVAL 168 HOURS AS late
    FROM parsed_events
    WHERE kind = 'CI' AND run_parts IS NOT NULL AND run_end_ms - run_start_ms IS NOT NULL
)
SELECT array_to_string(run_parts[:3], '|') AS pipeline_id,
    CAST(date_trunc('week', epoch_ms(run_start_ms)) AS DATE) AS week,
    count(*) FILTER (NOT late) AS runs,
    count(*) FILTER (NOT late AND run_status = 'Failed') AS failed,
    avg(run_end_ms - run_start_ms) FILTER (NOT late) / 60000 AS avg_minutes,
    count(*) FILTER (late) AS late_events
FROM runs
GROUP BY 1, 2
