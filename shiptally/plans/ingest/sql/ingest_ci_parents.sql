-- uses: named_rows
WITH history AS (
    SELECT 0 AS seq, model, id, parent_id, name, origin, refreshed_at, false AS is_own FROM entities
    UNION ALL
    SELECT seq, model, id, parent_id, IF(model = 'compute_Application', doc->>'name', NULL), origin,
        received_at, starts_with(endpoint, lower(model))
    FROM named_rows
)
SELECT model, id, first(parent_id ORDER BY seq) AS parent_id,
    last(name ORDER BY IF(is_own AND model = 'compute_Application', seq, -seq)) AS name,
    last(origin ORDER BY IF(is_own, seq, -seq)) AS origin,
    last(refreshed_at ORDER BY seq) AS refreshed_at
FROM history
WHERE model IN ('cicd_Organization', 'cicd_Pipeline', 'cicd_Repository', 'compute_Application')
GROUP BY model, id
