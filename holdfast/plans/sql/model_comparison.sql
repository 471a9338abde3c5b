WITH newest AS (
    FROM metric_samples
    WHERE model_name IS NOT NULL AND isfinite(metric_value)
      AND metric_name IN ('accuracy', 'precision', 'recall', 'f1_score', 'roc_auc')
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id, model_name, metric_name ORDER BY ts DESC, received_at DESC, metric_value DESC
    ) = 1
),
models AS (
    SELECT deployment_id, model_name,
           max(metric_value) FILTER (metric_name = 'accuracy') AS accuracy,
           max(metric_value) FILTER (metric_name = 'precision') AS precision_score,
           max(metric_value) FILTER (metric_name = 'recall') AS recall_score,
           max(metric_value) FILTER (metric_name = 'f1_score') AS f1_score,
           max(metric_value) FILTER (metric_name = 'roc_auc') AS roc_auc
    FROM newest GROUP BY ALL
)
SELECT *, coalesce(roc_auc = max(roc_auc) OVER (PARTITION BY deployment_id), false) AS is_best FROM models
