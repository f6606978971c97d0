WITH documents AS (
    SELECT model, id, IF(model = 'qa_CodeQuality', try_cast(attributes AS JSON), NULL) AS report,
        IF(model = 'qa_TestCase', try_cast(attributes AS JSON), NULL) AS test
    FROM entities
    WHERE model IN ('qa_CodeQuality', 'qa_TestCase')
)
SELECT model, id, report->>'$.bugs.value' AS bugs,
    report->>'$.branchCoverage.value' AS branch_coverage,
    report->>'$.codeSmells.value' AS code_smells,
    report->>'$.complexity.value' AS complexity,
    report->>'$.coverage.value' AS coverage,
    report->>'$.duplications.value' AS duplications,
    report->>'$.duplicatedBlocks.value' AS duplicated_blocks,
    report->>'$.lineCoverage.value' AS line_coverage,
    report->>'$.securityHotspots.value' AS security_hotspots,
    report->>'$.vulnerabilities.value' AS vulnerabilities,
    test->>'$.before.description' AS before_description,
    test->>'$.before.condition' AS before_condition,
    test->>'$.after.description' AS after_description,
    test->>'$.after.condition' AS after_condition
FROM documents
