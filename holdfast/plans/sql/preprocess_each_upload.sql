WITH fitted AS (
    SELECT (deployment_id, uploaded_at) AS grp, * FROM {{numeric_uploads}}
    SEMI JOIN (FROM {{missing_value_gate}} WHERE passed) USING (deployment_id, uploaded_at)
),
applied AS (FROM fitted)
SELECT * EXCLUDE (grp, received_at) FROM {{prepared_rows}}
