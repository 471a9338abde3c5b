WITH samples AS (
    FROM metric_samples
    WHERE metric_name IN ('accuracy', 'f1_score', 'roc_auc') AND model_name IN ('LogisticRegression', 'RandomForest')
       OR metric_name IN ('run_duration_sec', 'rows_processed', 'run_success') AND model_name IS NULL
)
SELECT deployment_id, metric_name, model_name, period_start,
       CASE metric_name WHEN 'rows_processed' THEN 'Maximum' WHEN 'run_success' THEN 'Sum' ELSE 'Average' END
           AS statistic,
       CASE statistic WHEN 'Maximum' THEN max_value WHEN 'Sum' THEN sum_value ELSE avg_value END AS metric_value,
       sample_count
FROM {{period_totals}}
