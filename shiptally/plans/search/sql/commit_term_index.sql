-- DuckDB lower-cases letter by letter, so Unicode's two special cases are spelled out.
WITH words AS (
    SELECT id, regexp_extract_all(message, '[\p{L}\p{M}\p{Nd}]+') AS words FROM vcs_commits
)
SELECT lower(regexp_replace(replace(word, 'İ', 'i' || chr(775)), '(\p{L})Σ$', '\1ς')) AS term,
    id AS commit_id, count(*) AS occurrences, CAST(min(place) AS INT) AS first_position
FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
GROUP BY ALL
