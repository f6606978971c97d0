-- Each row that each valid post names: (endpoint pattern, model, id, parent id).
-- uses: valid_posts
SELECT DISTINCT seq, received_at, endpoint, doc, origin, r[2] AS model, r[3] AS id,
    r[4] AS parent_id
FROM (
    SELECT *, unnest([
        ['cicd_(build.*|.*_with_build|pipeline|.*_from_run)', 'cicd_Organization', run_org],
        ['cicd_(build.*|.*_with_build|pipeline)', 'cicd_Pipeline', run_pipeline, run_org],
        ['cicd_(build.*|.*_with_build)', 'cicd_Build', run],
        ['cicd_(artifact.*|repository|organization)', 'cicd_Organization', artifact_org],
        ['cicd_(artifact.*|repository)', 'cicd_Repository', artifact_repo, artifact_org],
        ['cicd_artifact.*', 'cicd_Artifact', artifact],
        ['.*commit_association', 'cicd_ArtifactCommitAssociation', artifact || '|' || sha],
        ['cicd_artifact_deployment', 'cicd_ArtifactDeployment', artifact || '|' || deploy],
        ['cicd_.*deployment.*', 'cicd_Deployment', deploy],
        ['compute_application', 'compute_Application', doc->>'uid'],
        ['ims_.*', 'ims_Incident', '|' || (doc->>'data_incident_id')],
        ['ims_.*', 'ims_IncidentApplicationImpact',
            concat('|', doc->>'data_incident_id', '|', doc->>'compute_Application')],
        ['tms_task', 'tms_Task', concat(doc->>'data_task_source', '|', doc->>'data_task_id')],
        ['vcs_pull.*|.*commit_association', 'vcs_Organization', code_org],
        ['vcs_pull.*|.*commit_association', 'vcs_Repository', code_repo],
        ['vcs_pull_request|.*commit.*', 'vcs_Commit', sha],
        ['vcs_pull.*', 'vcs_PullRequest', pull],
        ['vcs_pull_request', 'vcs_User',
            concat(doc->>'data_pull_request_source', '|', doc->>'data_pull_request_author')],
        ['.*_review', 'vcs_PullRequestReview', concat(pull, '|', doc->>'data_review_id')],
        ['vcs_pull_request_commit', 'vcs_PullRequestCommit', pull || '|' || sha],
        ['vcs_user_tool.*', 'vcs_User', seat_user],
        ['vcs_user_tool.*', 'vcs_Organization', seat_org],
        ['vcs_user_tool.*', 'vcs_UserTool', seat],
        ['vcs_user_tool_usage', 'vcs_UserToolUsage',
            concat(seat, '|', epoch_us(try_cast(doc->>'data_used_at' AS TIMESTAMPTZ)) // 1000)],
        ['metrics_definition', 'metrics_Definition', doc->>'data_uid'],
        ['metrics_tag', 'metrics_Tag', doc->>'data_uid'],
        ['metrics_value', 'metrics_Definition', doc->>'data_definition'],
        ['metrics_value', 'metrics_Value', concat(doc->>'data_definition', '|', doc->>'data_uid')],
        ['metrics_value_tag', 'metrics_Tag', doc->>'data_tag_id'],
        ['metrics_value_tag', 'metrics_Value',
            concat(doc->>'data_value_definition_uid', '|', doc->>'data_value_uid')],
        ['metrics_value_tag', 'metrics_ValueTag', concat_ws('|',
            doc->>'data_value_definition_uid', doc->>'data_value_uid', doc->>'data_tag_id')],
        ['survey_survey', 'survey_Survey', uid_source],
        ['survey_question', 'survey_Question', uid_source],
        ['survey_.*question_.*', 'survey_Survey', survey],
        ['survey_.*question_.*', 'survey_Question', question],
        ['survey_.*question_.*', 'survey_SurveyQuestionAssociation', survey || '|' || question],
        ['.*_response', 'survey_QuestionResponse',
            concat_ws('|', doc->>'data_uid', survey, question)]
    ]) AS r
    FROM valid_posts
    WHERE NOT starts_with(endpoint, 'delete_')
)
WHERE regexp_full_match(endpoint, r[1])
