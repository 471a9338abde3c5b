WITH numbers AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS row_id, tenure, monthly_charges, total_charges FROM {{padded_subscribers}})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (tenure, monthly_charges, total_charges))
),
pairs AS (
    SELECT x.column_name AS column_x, y.column_name AS column_y,
           if(y.value IS NULL, NULL, x.value) AS x, if(x.value IS NULL, NULL, y.value) AS y
    FROM numbers AS x JOIN numbers AS y USING (row_id)
)
SELECT column_x, column_y, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY column_x, column_y
