SELECT deployment_id, ts::DATE AS run_date, count(*) FILTER (event = 'STARTED') AS started,
       count(*) FILTER (event = 'COMPLETED') AS completed, count(*) FILTER (event = 'FAILED') AS failed,
       completed / nullif(completed + failed, 0) AS success_rate,
       avg(duration) FILTER (event = 'COMPLETED') AS mean_duration_sec,
       max(duration) FILTER (event = 'COMPLETED') AS max_duration_sec
FROM (
    SELECT *, regexp_extract(message, '^PIPELINE RUN (STARTED|COMPLETED|FAILED)', 1) AS event,
           TRY_CAST(regexp_extract(message, ' in ([0-9]+(\.[0-9]+)?)s$', 1) AS DOUBLE) AS duration
    FROM {{log_lines}}
)
WHERE event <> '' GROUP BY deployment_id, run_date
