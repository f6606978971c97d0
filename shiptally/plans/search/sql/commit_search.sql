-- uses: commit_term_index
WITH searches AS (
    SELECT search, string_split(lower(search), ' ') AS terms, unnest(terms) AS term
    FROM unnest(['cache', 'fix timeout', 'Session TOKEN retry', 'größe', 'qqqq cache']) s(search)
)
SELECT search, commit_id, repository_id, CAST(sum(occurrences) AS BIGINT) AS hits
FROM searches JOIN commit_term_index USING (term) JOIN vcs_commits c ON c.id = commit_id
GROUP BY search, terms, commit_id, repository_id
HAVING count(*) = len(terms)
