-- The features and label of the rows of `encoded` that have a label.
SELECT customer_id, senior_citizen, tenure, monthly_charges, total_charges,
       COLUMNS('^(gender|partner|dependents)_enc$')::DOUBLE AS "\0",
       COLUMNS('^(contract_.+|payment_.+_(card|check)|internet_(fiber_optic|no))$')::DOUBLE AS "\0",
       (churn = 'Yes')::INT AS label
FROM encoded WHERE churn IN ('Yes', 'No')
