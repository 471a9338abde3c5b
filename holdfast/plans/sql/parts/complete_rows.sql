-- The rows of `raw` that lack no text, with their numbers read.
FROM {{with_numbers}}
WHERE customer_id || gender || partner || dependents || phone_service || multiple_lines || internet_service
   || online_security || online_backup || device_protection || tech_support || streaming_tv || streaming_movies
   || contract || paperless_billing || payment_method || churn IS NOT NULL
