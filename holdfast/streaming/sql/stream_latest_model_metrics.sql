SELECT *, count(*) OVER (PARTITION BY deployment_id, model_name) AS rows_seen
FROM {{finite_history}} WHERE model_name IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY deployment_id, model_name)
