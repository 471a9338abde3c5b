SELECT deployment_id, row_no, ts, model_name,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (deployment_id, row_no, ts, model_name)))
            THEN COLUMNS(* EXCLUDE (deployment_id, row_no, ts, model_name)) END AS "\0"
FROM model_metrics
