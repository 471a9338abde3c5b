-- A row of nulls changes no column's statistics, but keeps the columns of an empty table in a report.
FROM {{numeric_subscribers}} UNION ALL BY NAME SELECT NULL AS churn
