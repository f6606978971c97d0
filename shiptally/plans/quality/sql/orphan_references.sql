WITH parent_models(model, target) AS (VALUES
    ('vcs_Repository', 'vcs_Organization'), ('cicd_Pipeline', 'cicd_Organization'),
    ('cicd_Repository', 'cicd_Organization'), ('cicd_Artifact', 'cicd_Repository'),
    ('tms_Epic', 'tms_Project'), ('qa_CodeQuality', 'vcs_Repository')
), link_models(model, from_target, to_target) AS (VALUES
    ('tms_TaskAssignment', 'task', 'tms_User'),
    ('tms_TaskProjectRelationship', 'task', 'tms_Project'),
    ('tms_TaskBoardRelationship', 'task', 'tms_TaskBoard'),
    ('tms_TaskReleaseRelationship', 'task', 'tms_Release'),
    ('tms_TaskDependency', 'task', 'task'),
    ('cicd_ArtifactCommitAssociation', 'cicd_Artifact', 'commit'),
    ('cicd_ArtifactDeployment', 'cicd_Artifact', 'deployment'),
    ('ims_IncidentApplicationImpact', 'incident', 'compute_Application'),
    ('qa_TestExecutionCommitAssociation', 'execution', 'commit')
), pointers AS (
    -- Each is (column, value, target).
    SELECT 'entities' AS table_name, model, ['parent_id', parent_id, target] AS p
    FROM entities JOIN parent_models USING (model)
    UNION ALL
    SELECT 'entity_links', model,
        unnest([['from_id', from_id, from_target], ['to_id', to_id, to_target]])
    FROM entity_links JOIN link_models USING (model)
    UNION ALL
    SELECT 'cicd_builds', NULL, ['pipeline_id', pipeline_id, 'cicd_Pipeline'] FROM cicd_builds
    UNION ALL
    SELECT 'cicd_deployments', NULL, unnest([['build_id', build_id, 'build'],
        ['application_id', application_id, 'compute_Application']])
    FROM cicd_deployments
    UNION ALL
    SELECT 'tms_tasks', NULL, unnest([['parent_id', parent_id, 'task'],
        ['creator_id', creator_id, 'tms_User'], ['epic_id', epic_id, 'tms_Epic'],
        ['sprint_id', sprint_id, 'tms_Sprint']])
    FROM tms_tasks
    UNION ALL
    SELECT 'vcs_pull_requests', NULL, unnest([['repository_id', repository_id, 'vcs_Repository'],
        ['author_id', author_id, 'vcs_User'], ['merge_commit_id', merge_commit_id, 'commit']])
    FROM vcs_pull_requests
    UNION ALL
    SELECT 'vcs_commits', NULL, unnest([['repository_id', repository_id, 'vcs_Repository'],
        ['author_id', author_id, 'vcs_User']])
    FROM vcs_commits
    UNION ALL
    SELECT 'qa_test_executions', NULL, ['build_id', build_id, 'build'] FROM qa_test_executions
), known AS (
    SELECT model AS target, id FROM entities WHERE contains(model, '_')
    UNION ALL SELECT 'build', id FROM cicd_builds
    UNION ALL SELECT 'deployment', id FROM cicd_deployments
    UNION ALL SELECT 'incident', id FROM ims_incidents
    UNION ALL SELECT 'task', id FROM tms_tasks
    UNION ALL SELECT 'commit', id FROM vcs_commits
    UNION ALL SELECT 'execution', id FROM qa_test_executions
)
SELECT table_name, model, p[1] AS column_name, p[2] AS missing_id, count(*) AS referring_rows
FROM pointers ANTI JOIN known ON known.id = p[2] AND known.target = p[3]
WHERE p[2] IS NOT NULL
GROUP BY ALL
