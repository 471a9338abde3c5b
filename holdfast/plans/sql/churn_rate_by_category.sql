SELECT column_name, value AS category, count(*) AS row_count, count(*) FILTER (label = 'Yes') AS churned,
       churned / row_count AS churn_rate,
       churn_rate / (SELECT nullif(avg((churn = 'Yes')::INT), 0) FROM subscribers WHERE churn IN ('Yes', 'No')) AS lift
FROM {{subscriber_texts}}
WHERE label IN ('Yes', 'No') AND value IS NOT NULL AND column_name NOT IN ('customer_id', 'total_charges', 'churn')
GROUP BY column_name, value
