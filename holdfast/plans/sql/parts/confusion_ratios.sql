SELECT *,
       (20000 * (tp + tn) + tn + fp + fn + tp) // (2 * (tn + fp + fn + tp)) / 10000 AS accuracy,
       coalesce((20000 * tp + tp + fp) // nullif(2 * (tp + fp), 0) / 10000, 0) AS precision_score,
       coalesce((20000 * tp + tp + fn) // nullif(2 * (tp + fn), 0) / 10000, 0) AS recall_score,
       coalesce((40000 * tp + 2 * tp + fp + fn) // nullif(2 * (2 * tp + fp + fn), 0) / 10000, 0) AS f1_score
FROM (
    SELECT run_id, model_name,
           count(*) FILTER (actual = 0 AND probability <= 0.5) AS tn,
           count(*) FILTER (actual = 0 AND probability > 0.5) AS fp,
           count(*) FILTER (actual = 1 AND probability <= 0.5) AS fn,
           count(*) FILTER (actual = 1 AND probability > 0.5) AS tp
    FROM {{usable_scores}} GROUP BY ALL
)
