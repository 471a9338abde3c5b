-- The rows of `raw` with their probability by the saved logistic model.
SELECT raw.*, 1 / (1 + exp(-z)) AS probability
FROM raw JOIN (
    SELECT row_id, sum(weight * (coalesce(x, fill_value) - scale_min) / scale_range ORDER BY feature_name) AS z
    FROM {{feature_values}} JOIN saved_logistic USING (feature_name) GROUP BY row_id
) USING (row_id)
