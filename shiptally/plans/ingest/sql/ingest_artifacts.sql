-- uses: valid_posts
SELECT artifact AS id, first(artifact_repo ORDER BY seq) AS repository_id,
    first(IF(endpoint = 'cicd_artifact_with_build', run, NULL) ORDER BY seq) AS build_id,
    last(origin ORDER BY IF(endpoint IN ('cicd_artifact', 'cicd_artifact_with_build'), seq, -seq))
        AS origin,
    count(DISTINCT sha) FILTER (endpoint = 'cicd_artifact_commit_association') AS commits,
    count(DISTINCT deploy) FILTER (endpoint = 'cicd_artifact_deployment') AS deployments,
    max(received_at) AS refreshed_at
FROM valid_posts
WHERE starts_with(endpoint, 'cicd_artifact')
GROUP BY artifact
