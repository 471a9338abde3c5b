SELECT deployment_id, line_no, ts, log_level, nullif(regexp_extract(message, '^([A-Z]+)(:| \[)', 1), '') AS stage,
       message, line_count
FROM {{log_events}}
