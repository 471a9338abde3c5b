SELECT deployment_id, start_line_no, arg_min(ts, line_no) AS started_at, max(ts) FILTER (is_end) AS ended_at,
       max(message) FILTER (is_end) AS end_message,
       CASE WHEN end_message IS NULL THEN 'unfinished'
            WHEN end_message LIKE 'PIPELINE RUN FAILED%' THEN 'failed' ELSE 'success' END AS status,
       date_diff('millisecond', started_at, ended_at) AS milliseconds,
       regexp_extract(arg_min(message, line_no) FILTER (message LIKE 'INGESTION: success | rows=%'),
                      'rows=([0-9]*)', 1) AS digits
FROM {{run_lines}} GROUP BY deployment_id, start_line_no
