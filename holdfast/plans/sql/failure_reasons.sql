SELECT regexp_replace(trim(message[len('PIPELINE RUN FAILED:') + 1:], ' '), '[0-9]+', '#', 'g') AS reason,
       count(*) AS failures, count(DISTINCT deployment_id) AS deployments, min(ts) AS first_seen, max(ts) AS last_seen,
       count(*) / sum(count(*)) OVER () AS failure_share
FROM {{log_lines}} WHERE message LIKE 'PIPELINE RUN FAILED:%' GROUP BY reason
