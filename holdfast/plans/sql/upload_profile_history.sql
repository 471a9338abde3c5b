SELECT deployment_id, uploaded_at, column_name, count(value) AS value_count, count(*) - count(value) AS missing_count,
       median(value) AS median_value, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       lag(avg(value)) OVER (PARTITION BY deployment_id, column_name ORDER BY uploaded_at) AS previous_mean
FROM {{numeric_uploads}}
UNPIVOT INCLUDE NULLS (value FOR column_name IN (senior_citizen, tenure, monthly_charges, total_charges))
GROUP BY deployment_id, uploaded_at, column_name
