-- uses: task_stage_durations
SELECT stage_category, stage_detail,
    CASE WHEN days < 2 THEN '0-1' WHEN days < 5 THEN '2-4' WHEN days < 9 THEN '5-8'
        WHEN days < 13 THEN '9-12' ELSE 'over 12' END AS bucket,
    count(DISTINCT id) AS tasks
FROM (SELECT *, duration_ms * 1.15e-8 AS days FROM task_stage_durations)
WHERE stage_category IS DISTINCT FROM 'Done'
GROUP BY ALL
