-- uses: synced_records
WITH placed AS (
    SELECT r.*, CASE kind WHEN 'commits' THEN [text['org'], text['repo']]
            WHEN 'repositories' THEN [o.organization, o.repository]
            ELSE string_split(text['repository'], '/') END AS pieces,
        IF(len(pieces) = 2 AND pieces[1] != '' AND pieces[2] != '' AND kind != 'labels',
            source || '|' || pieces[1], NULL) AS organization_id,
        organization_id || '|' || pieces[2] AS repository_id
    FROM synced_records r
    LEFT JOIN sync_repository_owners o ON o.stream = r.stream AND o.record_id = r.id
), described AS (
    SELECT *, CASE kind WHEN 'labels' THEN nullif(text['name'], '')
        WHEN 'branches' THEN repository_id || '|' || nullif(text['name'], '')
        WHEN 'commits' THEN repository_id || '|' || nullif(text['oid'], '')
        WHEN 'pull_requests' THEN repository_id || '|' || id
        WHEN 'repositories' THEN coalesce(repository_id, '|' || source || ':' || id) END AS row_id
    FROM placed
), newest AS (
    SELECT DISTINCT ON (kind, row_id) * FROM described WHERE row_id IS NOT NULL ORDER BY newness DESC
)
SELECT CASE kind WHEN 'labels' THEN 'vcs_Label' WHEN 'branches' THEN 'vcs_Branch'
        WHEN 'commits' THEN 'vcs_Commit' WHEN 'pull_requests' THEN 'vcs_PullRequest'
        ELSE 'vcs_Repository' END AS model,
    row_id AS id, IF(kind = 'repositories', organization_id, repository_id) AS parent_id,
    text[CASE kind WHEN 'commits' THEN 'message' WHEN 'pull_requests' THEN 'title'
        WHEN 'repositories' THEN 'fields.name' ELSE 'name' END] AS name,
    IF(kind = 'pull_requests', text['state'], NULL) AS state_detail,
    IF(kind IN ('labels', 'branches'), NULL, cursor) AS changed_at, connection AS origin
FROM newest
UNION
SELECT 'vcs_Repository', repository_id, organization_id, NULL, NULL, NULL, NULL FROM newest
WHERE repository_id IS NOT NULL
    AND repository_id NOT IN (SELECT row_id FROM newest WHERE kind = 'repositories')
UNION
SELECT 'vcs_Organization', organization_id, NULL, NULL, NULL, NULL, NULL FROM newest
WHERE organization_id IS NOT NULL
