SELECT deployment_id, metric_name, coalesce(model_name, '') AS model_name,
       time_bucket(INTERVAL 120 SECOND, ts, TIMESTAMP '1970-01-01') AS period_start,
       count(*) AS sample_count, avg(metric_value) AS avg_value, max(metric_value) AS max_value,
       sum(metric_value) AS sum_value
FROM samples WHERE isfinite(metric_value) GROUP BY ALL
