-- One row per subscriber and text column, nulls included. A row of nulls keeps the columns of an empty table.
FROM (
    SELECT * EXCLUDE (senior_citizen, tenure, monthly_charges), churn AS label FROM subscribers
    UNION ALL BY NAME SELECT NULL AS label
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (label))))
