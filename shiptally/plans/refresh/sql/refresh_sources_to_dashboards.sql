-- uses: sync_tracker_to_tasks, sync_ci_runs_to_builds, sync_pager_to_incidents, sync_convert_all_sources
WITH filed AS (SELECT id, created_at, origin FROM sync_tracker_to_tasks WHERE type_detail = 'Incident')
SELECT 'tms_Task' AS model, id, created_at AS happened_at, origin FROM sync_tracker_to_tasks
UNION ALL
SELECT 'ims_Incident', * FROM filed
UNION ALL
SELECT 'ims_Incident', id, created_at, origin FROM sync_pager_to_incidents
WHERE NOT suffix(id, '|') AND id NOT IN (SELECT id FROM filed)
UNION ALL
SELECT 'cicd_Build', id, created_at, origin FROM sync_ci_runs_to_builds
UNION ALL
SELECT 'cicd_Deployment', 'transformed_build|' || split_part(id, '|', -1), started_at, origin
FROM sync_ci_runs_to_builds
WHERE contains(workflow_name, 'deploy')
QUALIFY id = max(id) OVER (PARTITION BY split_part(id, '|', -1))
UNION ALL
SELECT model, id, changed_at, origin FROM sync_convert_all_sources WHERE model = 'vcs_PullRequest'
