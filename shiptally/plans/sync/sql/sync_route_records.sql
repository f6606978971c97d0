-- uses: parsed_lines
SELECT origin, outcome, stream, kind, count(*) AS lines,
    CAST(epoch_ms(max(emitted_at)) AS TIMESTAMPTZ) AS last_emitted_at
FROM parsed_lines
GROUP BY ALL
