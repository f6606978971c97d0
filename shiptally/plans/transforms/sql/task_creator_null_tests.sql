-- uses: task_creator_ranking
SELECT column_name, tested, tested - filled AS failures, tested = filled AS passed
FROM (SELECT count(*) AS tested, count(COLUMNS(*)) FROM task_creator_ranking)
UNPIVOT (filled FOR column_name IN (year, month, creator_id, num_tasks_created, rank))
