SELECT deployment_id, start_line_no, started_at, ended_at, status, milliseconds / 1000 AS duration_sec,
       TRY_CAST(digits AS BIGINT) AS rows_read,
       CASE WHEN status = 'failed' AND contains(end_message, ':')
            THEN trim(end_message[strpos(end_message, ':') + 1:], ' ') END AS error
FROM {{logged_runs}}
