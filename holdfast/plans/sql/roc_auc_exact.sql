WITH scores AS (SELECT model_name AS grp, * FROM {{usable_scores}})
SELECT grp AS model_name, positives, negatives, half_wins / nullif(2 * positives * negatives, 0) AS roc_auc
FROM {{ranked_scores}}
