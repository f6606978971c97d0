SELECT *, len(subtasks) AS subtask_count, len(assignee_ids) AS assignee_count
FROM (
    SELECT id,
        ARRAY(SELECT {id: c.id, status_category: c.status.category}
            FROM tms_tasks c WHERE c.parent_id = t.id ORDER BY c.id) AS subtasks,
        list_sort(ARRAY(SELECT DISTINCT to_id FROM entity_links
            WHERE model = 'tms_TaskAssignment' AND from_id = t.id AND to_id IS NOT NULL))
            AS assignee_ids
    FROM tms_tasks t)
