SELECT column_name, value AS category, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code,
       count(*) AS row_count
FROM {{subscriber_texts}} WHERE value IS NOT NULL AND column_name NOT IN ('customer_id', 'total_charges')
GROUP BY column_name, value
