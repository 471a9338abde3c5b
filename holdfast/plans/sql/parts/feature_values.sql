-- What a saved model can ask of each `row_id` of `raw`: its numbers, and the flags that are set.
SELECT row_id, feature_name, x
FROM (SELECT row_id, senior_citizen, tenure, monthly_charges, total_charges FROM {{with_numbers}})
UNPIVOT INCLUDE NULLS (x FOR feature_name IN (senior_citizen, tenure, monthly_charges, total_charges))
UNION ALL
SELECT row_id, column_name || '=' || value, 1
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM raw)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL
SELECT row_id, 'intercept', 1 FROM raw
