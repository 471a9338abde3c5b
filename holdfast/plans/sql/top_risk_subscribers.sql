WITH raw AS (
    SELECT record_id AS row_id, * FROM {{newest_uploads}} WHERE customer_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY deployment_id, customer_id)
)
SELECT deployment_id,
       (row_number() OVER (PARTITION BY deployment_id ORDER BY rounded DESC, record_id))::INT AS risk_rank,
       record_id, customer_id, rounded AS probability
FROM (SELECT *, round(probability, 9) AS rounded FROM {{logistic_scores}} WHERE churn = 'No')
QUALIFY risk_rank <= 10
