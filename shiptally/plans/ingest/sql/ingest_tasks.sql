-- uses: task_versions
SELECT * EXCLUDE seq
    REPLACE (first(name) OVER history AS name, first(epic_id) OVER history AS epic_id)
FROM task_versions
WINDOW history AS (PARTITION BY id ORDER BY seq)
QUALIFY lead(seq) OVER history IS NULL
