-- Each line once; `ts`, `log_level` and `message` are null unless it is stamped.
SELECT deployment_id, line_no, line_text, ts,
       CASE WHEN ts IS NOT NULL THEN part.log_level END AS log_level,
       CASE WHEN ts IS NOT NULL THEN part.message END AS message
FROM (
    SELECT *, try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S,%g')::TIMESTAMP AS ts
    FROM (
        SELECT *, regexp_extract(line_text, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) \| ([A-Z]+) \| (.*)$',
                                 ['stamp', 'log_level', 'message']) AS part
        FROM (SELECT DISTINCT * FROM run_log)
    )
)
