SELECT deployment_id, row_no, 'churn_prediction' AS experiment, model_name AS run_name, model_name AS model_type,
       ts AS logged_at,
       [metric FOR metric IN [
           {name: 'accuracy', value: accuracy}, {name: 'precision', value: precision_score},
           {name: 'recall', value: recall_score}, {name: 'f1_score', value: f1_score}, {name: 'roc_auc', value: roc_auc}
       ] IF metric.value IS NOT NULL] AS metrics,
       len(metrics) = 5 AS complete
FROM {{finite_history}} WHERE model_name IS NOT NULL
