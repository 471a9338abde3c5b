WITH models AS {{latest_model_metrics}}
SELECT deployment_id, status AS last_status, coalesce(total_runs_logged, 0) AS total_runs_logged,
       (SELECT max(modified_at) FROM raw_files WHERE deployment_id = known.deployment_id) AS last_modified,
       (SELECT count(*) FROM model_metrics WHERE deployment_id = known.deployment_id) AS total_logged_rows,
       (SELECT roc_auc FROM models WHERE deployment_id = known.deployment_id AND model_name = 'LogisticRegression')
           AS logistic_roc_auc,
       (SELECT roc_auc FROM models WHERE deployment_id = known.deployment_id AND model_name = 'RandomForest')
           AS forest_roc_auc
FROM (
    SELECT deployment_id FROM run_log UNION SELECT deployment_id FROM raw_files
    UNION SELECT deployment_id FROM model_metrics
) AS known
LEFT JOIN {{last_run_status}} USING (deployment_id)
