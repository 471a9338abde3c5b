SELECT deployment_id, record_no AS line_no, max(ts) AS ts, max(log_level) AS log_level,
       string_agg(coalesce(message, line_text), chr(10) ORDER BY lines.line_no) AS message,
       string_agg(line_text, chr(10) ORDER BY lines.line_no) AS event_text, count(*) AS line_count
FROM (
    SELECT *, max(line_no) FILTER (ts IS NOT NULL) OVER (PARTITION BY deployment_id ORDER BY line_no) AS record_no
    FROM {{log_lines}}
) AS lines
WHERE record_no IS NOT NULL GROUP BY deployment_id, record_no
