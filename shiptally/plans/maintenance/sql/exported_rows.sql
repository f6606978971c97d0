SELECT 'entities' AS table_name, model, origin, refreshed_at FROM entities
UNION ALL SELECT 'entity_links', model, origin, refreshed_at FROM entity_links
UNION ALL SELECT 'cicd_builds', NULL, origin, refreshed_at FROM cicd_builds
UNION ALL SELECT 'cicd_deployments', NULL, origin, refreshed_at FROM cicd_deployments
UNION ALL SELECT 'ims_incidents', NULL, origin, refreshed_at FROM ims_incidents
UNION ALL SELECT 'tms_tasks', NULL, origin, refreshed_at FROM tms_tasks
UNION ALL SELECT 'vcs_pull_requests', NULL, origin, refreshed_at FROM vcs_pull_requests
UNION ALL SELECT 'vcs_commits', NULL, origin, refreshed_at FROM vcs_commits
UNION ALL SELECT 'qa_test_executions', NULL, origin, refreshed_at FROM qa_test_executions
