-- The rows of `raw` with their probability by the saved forest.
WITH RECURSIVE inputs AS MATERIALIZED (FROM {{feature_values}} SEMI JOIN saved_forest USING (feature_name)),
walk(row_id, node_id) AS (
    SELECT row_id, node_id FROM raw, saved_forest WHERE node_depth = 0
    UNION ALL
    SELECT row_id,
           if(coalesce(if(contains(feature_name, '='), coalesce(x, 0), x) <= threshold, missing_left), left_id, right_id)
    FROM walk JOIN saved_forest USING (node_id) LEFT JOIN inputs USING (row_id, feature_name)
    WHERE NOT is_leaf
)
FROM raw JOIN (
    SELECT row_id, avg(churn_share) AS probability FROM walk JOIN saved_forest USING (node_id) WHERE is_leaf GROUP BY row_id
) USING (row_id)
