WITH held AS (
    SELECT record_id, list_position(['contract', 'payment_method', 'internet_service'], column_name) AS column_no,
           column_name || '_' || value AS flag
    FROM subscriber_uploads UNPIVOT (value FOR column_name IN (contract, payment_method, internet_service))
),
flags AS (
    SELECT flag, (row_number() OVER (ORDER BY column_no, flag) - 1)::INT AS position
    FROM (FROM (SELECT DISTINCT column_no, flag FROM held) QUALIFY flag > min(flag) OVER (PARTITION BY column_no))
),
active AS (
    SELECT record_id, list(flag ORDER BY position) AS names, list(position ORDER BY position) AS positions
    FROM held JOIN flags USING (flag) GROUP BY record_id
)
SELECT record_id, (SELECT count(*) FROM flags)::INT AS flag_count,
       coalesce(names, []) AS active_flags, coalesce(positions, []) AS active_positions
FROM subscriber_uploads LEFT JOIN active USING (record_id)
