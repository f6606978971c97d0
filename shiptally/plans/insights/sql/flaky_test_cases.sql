WITH outcomes AS (
    SELECT result.test_case_id, to_id, count(DISTINCT result.status_category) = 2 AS flaky
    FROM (SELECT id, unnest(results) AS result FROM qa_test_executions) e
    JOIN entity_links l ON l.model = 'qa_TestExecutionCommitAssociation' AND l.from_id = e.id
    WHERE to_id IS NOT NULL AND result.test_case_id IS NOT NULL
        AND result.status_category IN ('Success', 'Failure')
    GROUP BY ALL
)
SELECT test_case_id, count(*) AS commits, count(*) FILTER (flaky) AS flaky_commits,
    flaky_commits / commits AS flaky_share
FROM outcomes
GROUP BY test_case_id
