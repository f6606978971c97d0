SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY value) AS position
FROM (
    SELECT 'workflow' AS filter_name, name AS value FROM entities WHERE model = 'cicd_Pipeline'
    UNION SELECT 'epic', name FROM entities WHERE model = 'tms_Epic'
    UNION SELECT 'epic_status', status.detail FROM entities WHERE model = 'tms_Epic'
    UNION SELECT 'board', name FROM entities WHERE model = 'tms_TaskBoard'
    UNION SELECT 'project', uid FROM entities WHERE model = 'tms_Project')
WHERE value IS NOT NULL
