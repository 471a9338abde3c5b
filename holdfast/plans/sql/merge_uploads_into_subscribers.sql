WITH newest AS (
    FROM subscriber_uploads WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY uploaded_at DESC, record_id DESC) = 1
)
SELECT *, 'kept' AS action, NULL::TIMESTAMP AS uploaded_at FROM subscribers ANTI JOIN newest USING (customer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (record_id, deployment_id, received_at),
       if(EXISTS (FROM subscribers WHERE subscribers.customer_id = newest.customer_id), 'updated', 'inserted') AS action
FROM newest
