SELECT count(*) FILTER (status.category = 'Todo') AS open_tasks,
    count(*) FILTER (created_at >= '2025-05-31' AND created_at < '2025-06-30') AS created,
    count(*) FILTER (status.category = 'Done'
        AND updated_at >= '2025-05-31' AND updated_at < '2025-07-01') AS completed
FROM tms_tasks
