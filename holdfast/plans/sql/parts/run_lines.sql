-- The stamped lines from each start up to the run's first end, with the seconds since the line before.
WITH started AS (
    SELECT *, message LIKE 'PIPELINE RUN COMPLETED%' OR message LIKE 'PIPELINE RUN FAILED%' AS is_end,
           max(line_no) FILTER (message LIKE 'PIPELINE RUN STARTED%') OVER in_order AS start_line_no,
           date_diff('millisecond', lag(ts) OVER in_order, ts) AS milliseconds
    FROM {{log_lines}} WHERE ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY deployment_id ORDER BY line_no)
)
FROM started WHERE start_line_no IS NOT NULL
QUALIFY line_no <= coalesce(min(line_no) FILTER (is_end) OVER (PARTITION BY deployment_id, start_line_no), line_no)
