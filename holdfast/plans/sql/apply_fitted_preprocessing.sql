WITH fitted AS (WITH raw AS (FROM subscribers) SELECT 0 AS grp, * FROM {{complete_rows}}),
applied AS (SELECT 0 AS grp, * FROM {{numeric_uploads}})
SELECT record_id, senior_citizen, tenure, monthly_charges, total_charges, gender_enc, partner_enc, dependents_enc
FROM {{encoded_rows}}
