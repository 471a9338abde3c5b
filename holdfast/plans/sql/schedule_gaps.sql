SELECT *, if(gap_sec < 115, 'early', 'late') AS kind,
       greatest(floor((gap_sec + 60) / 120) - 1, 0)::BIGINT AS missed_runs
FROM (
    SELECT deployment_id, line_no, ts AS started_at,
           lag(ts) OVER (PARTITION BY deployment_id ORDER BY line_no) AS previous_started_at,
           date_diff('millisecond', previous_started_at, ts) / 1000 AS gap_sec
    FROM {{log_lines}} WHERE message LIKE 'PIPELINE RUN STARTED%'
)
WHERE gap_sec NOT BETWEEN 115 AND 125
