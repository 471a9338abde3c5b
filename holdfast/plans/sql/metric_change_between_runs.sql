SELECT deployment_id, row_no, model_name, lag(row_no) OVER runs AS previous_row_no,
       accuracy - lag(accuracy) OVER runs AS accuracy_change, f1_score - lag(f1_score) OVER runs AS f1_change,
       roc_auc - lag(roc_auc) OVER runs AS roc_auc_change, max(roc_auc) OVER runs AS best_roc_auc
FROM {{finite_history}} WHERE model_name IS NOT NULL
WINDOW runs AS (PARTITION BY deployment_id, model_name ORDER BY row_no)
