SELECT *, count(*) OVER (PARTITION BY deployment_id) AS total_logged_rows
FROM {{finite_history}}
QUALIFY model_name IS NOT NULL AND row_no = max(row_no) OVER (PARTITION BY deployment_id, model_name)
