WITH scoped AS (
    SELECT 'cicd_builds' AS table_name, id, uid, pipeline_id AS scope FROM cicd_builds
    UNION ALL SELECT 'cicd_deployments', id, uid, source FROM cicd_deployments
    UNION ALL SELECT 'ims_incidents', id, uid, source FROM ims_incidents
    UNION ALL SELECT 'tms_tasks', id, uid, source FROM tms_tasks
    UNION ALL SELECT 'vcs_pull_requests', id, uid, repository_id FROM vcs_pull_requests
    UNION ALL SELECT 'vcs_commits', id, uid, repository_id FROM vcs_commits
    UNION ALL SELECT 'qa_test_executions', id, uid, source FROM qa_test_executions
), keyed AS (
    SELECT *, concat(scope, '|', uid) AS key,
        count(*) OVER (PARTITION BY table_name, key) AS holders
    FROM scoped
), audited AS (
    SELECT unnest(['cicd_builds', 'cicd_deployments', 'ims_incidents', 'tms_tasks',
        'vcs_pull_requests', 'vcs_commits', 'qa_test_executions']) AS table_name
)
SELECT table_name, count(id) AS row_count, count(*) FILTER (id != key) AS mismatched,
    count(id) FILTER (coalesce(scope, '') = '') AS without_scope,
    count(*) FILTER (holders > 1) AS colliding
FROM audited LEFT JOIN keyed USING (table_name)
GROUP BY table_name
