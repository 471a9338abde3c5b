SELECT deployment_id, line_no, ts, regexp_extract(message, '\[([^\]]*)\]', 1) AS model_name,
       TRY_CAST(regexp_extract(plain, '''accuracy'': ([-+0-9.e]+)[,}]', 1) AS DOUBLE) AS accuracy,
       TRY_CAST(regexp_extract(plain, '''precision'': ([-+0-9.e]+)[,}]', 1) AS DOUBLE) AS precision_score,
       TRY_CAST(regexp_extract(plain, '''recall'': ([-+0-9.e]+)[,}]', 1) AS DOUBLE) AS recall_score,
       TRY_CAST(regexp_extract(plain, '''f1_score'': ([-+0-9.e]+)[,}]', 1) AS DOUBLE) AS f1_score,
       TRY_CAST(regexp_extract(plain, '''roc_auc'': ([-+0-9.e]+)[,}]', 1) AS DOUBLE) AS roc_auc
FROM (SELECT *, regexp_replace(message, 'np\.float64\(([^)]*)\)', '\1', 'g') AS plain FROM {{log_lines}})
WHERE regexp_matches(message, '^EVALUATION \[[^\]]*\]: \{')
