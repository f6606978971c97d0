WITH stored AS (
    SELECT model, id, uid, origin, refreshed_at, parent_id FROM entities
    UNION ALL BY NAME SELECT model, refreshed_at, from_id, to_id FROM entity_links
    UNION ALL BY NAME SELECT 'cicd_Build' AS model, COLUMNS('id$|origin|refr') FROM cicd_builds
    UNION ALL BY NAME
        SELECT 'cicd_Deployment' AS model, COLUMNS('id$|origin|refr') FROM cicd_deployments
    UNION ALL BY NAME SELECT 'ims_Incident' AS model, COLUMNS('id$|origin|refr') FROM ims_incidents
    UNION ALL BY NAME SELECT 'tms_Task' AS model, COLUMNS('id$|origin|refr') FROM tms_tasks
    UNION ALL BY NAME
        SELECT 'vcs_PullRequest' AS model, COLUMNS('id$|origin|refr') FROM vcs_pull_requests
    UNION ALL BY NAME SELECT 'vcs_Commit' AS model, COLUMNS('id$|origin|refr') FROM vcs_commits
    UNION ALL BY NAME
        SELECT 'qa_TestExecution' AS model, COLUMNS('id$|origin|refr') FROM qa_test_executions
), catalog (model, column_name, target) AS (VALUES
    ('vcs_Repository', 'parent_id', 'vcs_Organization'),
    ('cicd_Pipeline', 'parent_id', 'cicd_Organization'),
    ('cicd_Repository', 'parent_id', 'cicd_Organization'),
    ('cicd_Artifact', 'parent_id', 'cicd_Repository'),
    ('tms_Epic', 'parent_id', 'tms_Project'),
    ('qa_CodeQuality', 'parent_id', 'vcs_Repository'),
    ('tms_TaskAssignment', 'from_id', 'tms_Task'),
    ('tms_TaskAssignment', 'to_id', 'tms_User'),
    ('tms_TaskProjectRelationship', 'from_id', 'tms_Task'),
    ('tms_TaskProjectRelationship', 'to_id', 'tms_Project'),
    ('tms_TaskBoardRelationship', 'from_id', 'tms_Task'),
    ('tms_TaskBoardRelationship', 'to_id', 'tms_TaskBoard'),
    ('tms_TaskReleaseRelationship', 'from_id', 'tms_Task'),
    ('tms_TaskReleaseRelationship', 'to_id', 'tms_Release'),
    ('tms_TaskDependency', 'from_id', 'tms_Task'),
    ('tms_TaskDependency', 'to_id', 'tms_Task'),
    ('cicd_ArtifactCommitAssociation', 'from_id', 'cicd_Artifact'),
    ('cicd_ArtifactCommitAssociation', 'to_id', 'vcs_Commit'),
    ('cicd_ArtifactDeployment', 'from_id', 'cicd_Artifact'),
    ('cicd_ArtifactDeployment', 'to_id', 'cicd_Deployment'),
    ('ims_IncidentApplicationImpact', 'from_id', 'ims_Incident'),
    ('ims_IncidentApplicationImpact', 'to_id', 'compute_Application'),
    ('qa_TestExecutionCommitAssociation', 'from_id', 'qa_TestExecution'),
    ('qa_TestExecutionCommitAssociation', 'to_id', 'vcs_Commit'),
    ('cicd_Build', 'pipeline_id', 'cicd_Pipeline'),
    ('cicd_Deployment', 'application_id', 'compute_Application'),
    ('cicd_Deployment', 'build_id', 'cicd_Build'),
    ('tms_Task', 'parent_id', 'tms_Task'),
    ('tms_Task', 'creator_id', 'tms_User'),
    ('tms_Task', 'epic_id', 'tms_Epic'),
    ('tms_Task', 'sprint_id', 'tms_Sprint'),
    ('vcs_PullRequest', 'repository_id', 'vcs_Repository'),
    ('vcs_PullRequest', 'author_id', 'vcs_User'),
    ('vcs_PullRequest', 'merge_commit_id', 'vcs_Commit'),
    ('vcs_Commit', 'repository_id', 'vcs_Repository'),
    ('vcs_Commit', 'author_id', 'vcs_User'),
    ('qa_TestExecution', 'build_id', 'cicd_Build')
), matches AS (
    SELECT c.model, c.id, c.refreshed_at,
        {column_name: column_name, model: p.model, id: p.id, uid: p.uid, origin: p.origin} AS parent
    FROM (UNPIVOT stored ON COLUMNS('_id$') INTO NAME column_name VALUE named) c
    JOIN catalog USING (model, column_name)
    JOIN stored p ON p.model = target AND p.id = named
), summaries AS (
    SELECT parent.model AS model, parent.id AS id, {model: m.model, column_name: parent.column_name,
        row_count: count(*), refreshed_at: CAST(max(refreshed_at) AS TIMESTAMPTZ)} AS child
    FROM matches m
    GROUP BY parent.model, parent.id, m.model, parent.column_name
)
SELECT model, id, coalesce(parents, []) AS parents, coalesce(children, []) AS children
FROM (SELECT DISTINCT model, id FROM stored WHERE id IS NOT NULL)
LEFT JOIN (SELECT model, id, list_sort(list(parent)) AS parents FROM matches GROUP BY ALL)
    USING (model, id)
LEFT JOIN (SELECT model, id, list_sort(list(child)) AS children FROM summaries GROUP BY ALL)
    USING (model, id)
