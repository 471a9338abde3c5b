SELECT file_id, line_no,
       first(value ORDER BY column_position) FILTER (name = 'customerid') AS customer_id,
       first(value ORDER BY column_position) FILTER (name = 'gender') AS gender,
       first(number ORDER BY column_position) FILTER (name = 'seniorcitizen') AS senior_citizen,
       first(value ORDER BY column_position) FILTER (name = 'partner') AS partner,
       first(value ORDER BY column_position) FILTER (name = 'dependents') AS dependents,
       first(number ORDER BY column_position) FILTER (name = 'tenure') AS tenure,
       first(value ORDER BY column_position) FILTER (name = 'phoneservice') AS phone_service,
       first(value ORDER BY column_position) FILTER (name = 'multiplelines') AS multiple_lines,
       first(value ORDER BY column_position) FILTER (name = 'internetservice') AS internet_service,
       first(value ORDER BY column_position) FILTER (name = 'onlinesecurity') AS online_security,
       first(value ORDER BY column_position) FILTER (name = 'onlinebackup') AS online_backup,
       first(value ORDER BY column_position) FILTER (name = 'deviceprotection') AS device_protection,
       first(value ORDER BY column_position) FILTER (name = 'techsupport') AS tech_support,
       first(value ORDER BY column_position) FILTER (name = 'streamingtv') AS streaming_tv,
       first(value ORDER BY column_position) FILTER (name = 'streamingmovies') AS streaming_movies,
       first(value ORDER BY column_position) FILTER (name = 'contract') AS contract,
       first(value ORDER BY column_position) FILTER (name = 'paperlessbilling') AS paperless_billing,
       first(value ORDER BY column_position) FILTER (name = 'paymentmethod') AS payment_method,
       first(number ORDER BY column_position) FILTER (name = 'monthlycharges') AS monthly_charges,
       first(value ORDER BY column_position) FILTER (name = 'totalcharges') AS total_charges,
       first(value ORDER BY column_position) FILTER (name = 'churn') AS churn
FROM (SELECT *, lower(replace(column_name, '_', '')) AS name FROM {{csv_fields}})
GROUP BY file_id, line_no
