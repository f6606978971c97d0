-- Valid posts numbered in order of arrival, with the key parts that their variables spell.
-- uses: judged_posts
SELECT row_number() OVER (ORDER BY received_at, post_id) AS seq, post_id, received_at, endpoint,
    doc,
    doc->>'data_origin' AS origin,
    concat(doc->>'data_run_source', '|', doc->>'data_run_organization') AS run_org,
    concat(run_org, '|', doc->>'data_run_pipeline') AS run_pipeline,
    concat(run_pipeline, '|', doc->>'data_run_id') AS run,
    concat(doc->>'data_artifact_source', '|', doc->>'data_artifact_organization') AS artifact_org,
    concat(artifact_org, '|', doc->>'data_artifact_repository') AS artifact_repo,
    concat(artifact_repo, '|', doc->>'data_artifact_id') AS artifact,
    concat(doc->>'data_deploy_source', '|', doc->>'data_deploy_id') AS deploy,
    CASE endpoint WHEN 'vcs_pull_request' THEN 'data_pull_request_'
        WHEN 'vcs_pull_request_review' THEN 'data_review_' ELSE 'data_commit_' END AS prefix,
    concat(doc->>(prefix || 'source'), '|', doc->>(prefix || 'organization')) AS code_org,
    concat(code_org, '|', doc->>(prefix || 'repository')) AS code_repo,
    concat(code_repo, '|', doc->>IF(endpoint = 'vcs_pull_request',
        'data_merge_commit_sha', 'data_commit_sha')) AS sha,
    concat(code_repo, '|', doc->>IF(endpoint = 'vcs_pull_request_commit',
        'data_pull_request_uid', 'data_pull_request_id')) AS pull,
    concat(doc->>'data_user_source', '|', doc->>'data_user_uid') AS seat_user,
    concat(doc->>'data_org_source', '|', doc->>'data_org_uid') AS seat_org,
    -- The canonical text of a tool that is a scalar or an object of scalars.
    IF(json_type(doc->'data_tool') != 'OBJECT', CAST(doc->'data_tool' AS VARCHAR),
        '{' || array_to_string([m.text FOR m IN list_sort([
            {size: strlen(k), name: k, text: to_json(k) || ': ' || (doc->'data_tool'->k)}
            FOR k IN json_keys(doc->'data_tool')])], ', ') || '}') AS tool,
    concat(seat_user, '|', seat_org, '|', array_to_string([
        IF(starts_with(piece, '\u'), lower(piece), piece)
        FOR piece IN regexp_extract_all(tool, '\\u....|\\.|[^\\]+')], '')) AS seat,
    concat(doc->>'data_survey_uid', '|', doc->>'data_survey_source') AS survey,
    concat(doc->>'data_question_uid', '|', doc->>'data_question_source') AS question,
    concat(doc->>'data_uid', '|', doc->>'data_source') AS uid_source
FROM judged_posts
WHERE verdict = 'valid'
