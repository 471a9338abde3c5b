WITH columns AS (
    SELECT deployment_id, uploaded_at, column_name, count(*) AS size, count(*) FILTER (missing) AS nulls,
           column_name IN ('senior_citizen', 'tenure', 'monthly_charges', 'total_charges') AND nulls < size AS fillable
    FROM (
        SELECT deployment_id, uploaded_at,
               COLUMNS(* EXCLUDE (record_id, deployment_id, uploaded_at, received_at)) IS NULL AS "\0"
        FROM {{numeric_uploads}}
    ) UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (deployment_id, uploaded_at))))
    GROUP BY deployment_id, uploaded_at, column_name
)
SELECT deployment_id, uploaded_at, max(size) AS row_count,
       sum(if(fillable, nulls, 0))::BIGINT AS values_filled, sum(if(fillable, 0, nulls))::BIGINT AS values_left,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (nulls > 0 AND NOT fillable), '')
           AS bad_columns,
       values_left = 0 AS passed
FROM columns GROUP BY deployment_id, uploaded_at
