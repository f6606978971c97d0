-- The variables of each write endpoint. After a name, `?` is optional and `:t`, `:i`, `:n`, `:b`
-- and `:j` are a time, an integer, a number, a boolean and any JSON; the default is a string.
WITH shared AS (
    SELECT 'data_run_source data_run_organization data_run_pipeline data_run_id ' AS run,
        'data_artifact_source data_artifact_organization data_artifact_repository '
            || 'data_artifact_id ' AS artifact,
        'data_commit_source data_commit_organization data_commit_repository '
            || 'data_commit_sha ' AS sha,
        'data_deploy_source data_deploy_id ' AS deploy,
        'compute_Application status:j env:j deploy_start_time:t deploy_end_time:t ' AS rollout,
        'data_user_source data_user_uid data_org_source data_org_uid data_tool:j ' AS seat
), listed AS (
    SELECT unnest(map_entries(MAP {
        'cicd_build': run || 'run_status:j',
        'cicd_build_with_start_end': run || 'run_status:j run_start_time:t run_end_time:t',
        'cicd_artifact': artifact,
        'cicd_artifact_with_build': artifact || run,
        'cicd_artifact_commit_association': artifact || sha,
        'cicd_artifact_deployment': artifact || deploy,
        'cicd_deployment': deploy || rollout,
        'cicd_deployment_with_build': deploy || rollout || run,
        'cicd_organization': 'data_artifact_source? data_artifact_organization',
        'cicd_repository':
            'data_artifact_source data_artifact_organization data_artifact_repository',
        'cicd_organization_from_run': 'data_run_source? data_run_organization',
        'cicd_pipeline': 'data_run_source? data_run_organization? data_run_pipeline',
        'compute_application': 'uid name platform',
        'ims_incident_application_impact': 'data_incident_id data_incident_status:j '
            || 'data_incident_severity:j data_created_at:t data_resolved_at:t compute_Application',
        'tms_task': 'data_task_source data_task_id data_task_type:j data_task_status:j '
            || 'data_task_points:n data_task_priority data_task_created_at:t '
            || 'data_task_updated_at:t data_task_status_changelog:j',
        'vcs_pull_request': 'data_pull_request_source data_pull_request_organization '
            || 'data_pull_request_repository data_pull_request_id data_pull_request_author '
            || 'data_pull_request_state:j data_pull_request_create_time:t '
            || 'data_pull_request_merge_time:t data_pull_request_lines_added?:i '
            || 'data_pull_request_lines_deleted?:i data_merge_commit_sha',
        'vcs_pull_request_review': 'data_review_source data_review_organization '
            || 'data_review_repository data_pull_request_id data_review_id data_review_state:j '
            || 'data_review_submitted_at:t',
        'vcs_pull_request_commit':
            sha || 'data_pull_request_uid data_pull_request_number:i data_origin',
        'vcs_user_tool': seat || 'data_inactive:b data_started_at:t data_ended_at?:t',
        'vcs_user_tool_usage': seat || 'data_used_at:t data_recorded_at?:t',
        'metrics_definition': 'data_uid data_name data_value_type?:j',
        'metrics_tag': 'data_uid data_key data_value',
        'metrics_value': 'data_definition data_uid data_value data_computedAt:t',
        'metrics_value_tag': 'data_value_definition_uid data_value_uid data_tag_id',
        'survey_survey': 'data_uid data_source data_name? data_type_category? data_type_detail?',
        'survey_question': 'data_uid data_source data_question? data_response_category? '
            || 'data_response_detail? data_question_category? data_question_detail? data_origin',
        'survey_survey_question_association':
            'data_survey_uid data_survey_source data_question_uid data_question_source data_origin',
        'survey_question_response': 'data_survey_uid? data_survey_source? data_question_uid? '
            || 'data_question_source? data_uid data_response? data_submitted_at?:t data_origin',
        'delete_': ''
    }), recursive := true)
    FROM shared
), entries AS (
    SELECT key AS endpoint,
        unnest(string_split(
            value || IF(contains(value, 'data_origin'), '', ' data_origin?'), ' ')) AS entry
    FROM listed
)
SELECT endpoint, regexp_extract(entry, '^\w+') AS name, NOT contains(entry, '?') AS required,
    split_part(entry, ':', 2) AS type
FROM entries
WHERE entry != ''
