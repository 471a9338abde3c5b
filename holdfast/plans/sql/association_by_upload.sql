WITH pairs AS (
    SELECT struct_pack(deployment_id, uploaded_at) AS grp, contract AS category, churn AS label FROM subscriber_uploads
)
SELECT grp.deployment_id, grp.uploaded_at, row_count, dof, chi_square, p_value FROM {{chi_square_tests}}
