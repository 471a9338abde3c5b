SELECT * EXCLUDE (received_at) FROM {{newest_uploads}}
