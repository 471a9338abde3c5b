FROM subscriber_uploads
QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY deployment_id)
