SELECT deployment_id, row_no, metric_name, ts, model_name, metric_value
FROM (SELECT * RENAME (precision_score AS "precision", recall_score AS recall) FROM {{finite_history}})
UNPIVOT (metric_value FOR metric_name IN (accuracy, "precision", recall, f1_score, roc_auc))
WHERE ts IS NOT NULL AND model_name IS NOT NULL
