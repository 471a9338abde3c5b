SELECT deployment_id, (row_number() OVER (PARTITION BY deployment_id ORDER BY ts DESC, line_no DESC))::INT AS recency,
       line_no, ts, event_text
FROM {{log_events}} QUALIFY recency <= 50
