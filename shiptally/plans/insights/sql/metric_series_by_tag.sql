-- uses: ingest_metric_values
SELECT definition_id, tag_id, day, count(number) AS numbers, count(*) - count(number) AS unreadable,
    sum(number) AS total, avg(number) AS mean
FROM (
    SELECT definition_id, unnest(IF(tag_ids = [], [NULL], tag_ids)) AS tag_id,
        CAST(computed_at AS DATE) AS day,
        try_cast(regexp_extract(value, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS number
    FROM ingest_metric_values
    WHERE value_type = 'Numeric' AND value IS NOT NULL)
GROUP BY ALL
