SELECT deployment_id, uploaded_at, contract, count(*) AS row_count, count(*) FILTER (churn = 'Yes') AS churned,
       churned / row_count AS churn_rate
FROM subscriber_uploads WHERE contract IS NOT NULL AND churn IN ('Yes', 'No')
GROUP BY deployment_id, uploaded_at, contract
