SELECT deployment_id, start_line_no, metric_name, ts, metric_value,
       if(metric_name = 'run_duration_sec', 'Seconds', 'Count') AS unit
FROM (
    SELECT deployment_id, start_line_no, ended_at AS ts,
           sign(milliseconds) * ((abs(milliseconds) + 5) // 10) / 100 AS run_duration_sec,
           if(status = 'success', coalesce(TRY_CAST(digits AS DOUBLE), 0), 0) AS rows_processed,
           (status = 'success')::DOUBLE AS run_success
    FROM {{logged_runs}} WHERE status <> 'unfinished'
) UNPIVOT (metric_value FOR metric_name IN (run_duration_sec, rows_processed, run_success))
