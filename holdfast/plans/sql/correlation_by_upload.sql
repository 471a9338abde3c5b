WITH fitted AS (SELECT (deployment_id, uploaded_at) AS grp, * FROM {{numeric_uploads}}), applied AS (FROM fitted)
SELECT deployment_id, uploaded_at, count(*) AS row_count,
       round(nullif(corr(tenure, monthly_charges), 'NaN'::DOUBLE), 3) AS tenure_monthly,
       round(nullif(corr(tenure, total_charges), 'NaN'::DOUBLE), 3) AS tenure_total,
       round(nullif(corr(monthly_charges, total_charges), 'NaN'::DOUBLE), 3) AS monthly_total
FROM {{prepared_rows}} GROUP BY deployment_id, uploaded_at
