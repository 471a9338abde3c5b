SELECT deployment_id, string_split(line, ' | ')[1] AS last_run_timestamp,
       if(contains(line, 'COMPLETED'), 'success', 'failed') AS status,
       TRY_CAST(regexp_extract(line, 'in ([0-9.]+)s', 1) AS DOUBLE) AS duration_sec, total_runs_logged
FROM (
    SELECT deployment_id, arg_max(line_text, line_no) AS line, count(DISTINCT line_no) AS total_runs_logged
    FROM run_log WHERE regexp_matches(line_text, 'PIPELINE RUN (COMPLETED|FAILED)') GROUP BY deployment_id
)
