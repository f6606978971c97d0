-- uses: task_versions, valid_posts
WITH spans AS (
    SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq FROM task_versions
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM valid_posts d
        WHERE d.endpoint = 'delete_tms_task' AND d.origin = s.origin AND d.seq > s.seq
            AND d.seq < coalesce(s.next_seq, d.seq + 1)) AS removed
    FROM spans s
)
SELECT id, IF(bool_or(removed), NULL, first(name ORDER BY seq)) AS name,
    last(COLUMNS('^status_category$|^origin$|^refreshed_at$') ORDER BY seq)
FROM judged
GROUP BY id
HAVING NOT last(removed ORDER BY seq)
