WITH lines AS (
    SELECT *, regexp_extract(message, '^(INGESTION|PREPROCESSING|EDA|TRAINING|EVALUATION|MLOPS)', 1) AS stage
    FROM {{run_lines}}
    QUALIFY bool_or(message LIKE 'PIPELINE RUN COMPLETED%') OVER (PARTITION BY deployment_id, start_line_no)
)
SELECT deployment_id, stage, count(*) AS run_count, avg(seconds) AS mean_sec, max(seconds) AS max_sec
FROM (SELECT deployment_id, start_line_no, stage, sum(milliseconds) / 1000 AS seconds FROM lines GROUP BY ALL)
WHERE stage <> '' GROUP BY deployment_id, stage
