-- The prepared rows of `applied` with the codes learned from `fitted`, and the seven flags.
WITH categories AS (
    SELECT grp, list_sort(list(DISTINCT gender)) AS genders, list_sort(list(DISTINCT partner)) AS partners,
           list_sort(list(DISTINCT dependents)) AS dependent_values, list_sort(list(DISTINCT churn)) AS churns
    FROM fitted GROUP BY grp
)
SELECT prepared.*,
       (list_position(genders, gender) - 1)::INT AS gender_enc,
       (list_position(partners, partner) - 1)::INT AS partner_enc,
       (list_position(dependent_values, dependents) - 1)::INT AS dependents_enc,
       (list_position(churns, churn) - 1)::INT AS churn_enc,
       contract = 'One year' AS contract_one_year,
       contract = 'Two year' AS contract_two_year,
       payment_method = 'Credit card (automatic)' AS payment_credit_card,
       payment_method = 'Electronic check' AS payment_electronic_check,
       payment_method = 'Mailed check' AS payment_mailed_check,
       internet_service = 'Fiber optic' AS internet_fiber_optic,
       internet_service = 'No' AS internet_no
FROM {{prepared_rows}} AS prepared JOIN categories ON prepared.grp = categories.grp
