WITH raw AS (SELECT record_id AS row_id, * FROM subscriber_uploads)
SELECT record_id, deployment_id, customer_id, probability, (probability > 0.5)::INT AS predicted
FROM {{logistic_scores}}
