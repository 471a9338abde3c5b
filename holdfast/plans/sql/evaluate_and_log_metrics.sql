WITH scores AS (SELECT struct_pack(run_id, model_name) AS grp, * FROM {{usable_scores}})
SELECT run_id, model_name, positives + negatives AS test_rows, accuracy, precision_score, recall_score, f1_score,
       (10000 * half_wins + positives * negatives) // nullif(2 * positives * negatives, 0) / 10000 AS roc_auc
FROM {{confusion_ratios}} JOIN {{ranked_scores}} ON grp.run_id = run_id AND grp.model_name = model_name
