-- uses: parsed_events
WITH named AS (
    SELECT event_id, received_at, run_status,
        IF(pull_request_number IS NULL, NULL,
            list_append(commit_parts[:3], CAST(pull_request_number AS VARCHAR))) AS pull_parts,
        unnest([
            {model: 'cicd_Organization', parts: run_parts[:2]},
            ('cicd_Pipeline', run_parts[:3]),
            ('cicd_Build', run_parts),
            ('vcs_Organization', commit_parts[:2]),
            ('vcs_Repository', commit_parts[:3]),
            ('vcs_Commit', commit_parts),
            ('cicd_Organization', artifact_parts[:2]),
            ('cicd_Repository', artifact_parts[:3]),
            ('cicd_Artifact', artifact_parts),
            ('cicd_ArtifactCommitAssociation', artifact_parts || commit_parts),
            ('vcs_PullRequest', pull_parts),
            ('vcs_PullRequestCommit', pull_parts || commit_parts)]) AS r
    FROM parsed_events
    WHERE kind = 'CI' AND run_parts IS NOT NULL AND commit_parts IS NOT NULL
        AND (artifact_uri IS NULL OR artifact_parts IS NOT NULL)
)
SELECT r.model, array_to_string(r.parts, '|') AS id,
    last(IF(r.model = 'cicd_Build', run_status, NULL) ORDER BY received_at, event_id) AS status,
    count(DISTINCT event_id) AS events, max(received_at) AS refreshed_at
FROM named
WHERE r.parts IS NOT NULL
GROUP BY 1, 2
