WITH pairs AS (
    SELECT column_name AS grp, value AS category, label FROM {{subscriber_texts}}
    WHERE column_name NOT IN ('customer_id', 'total_charges', 'churn')
)
SELECT grp AS column_name, coalesce(row_count, 0) AS row_count, coalesce(dof, 0) AS dof,
       coalesce(chi_square, 0) AS chi_square, coalesce(p_value, 1) AS p_value
FROM (SELECT DISTINCT grp FROM pairs) LEFT JOIN {{chi_square_tests}} USING (grp)
