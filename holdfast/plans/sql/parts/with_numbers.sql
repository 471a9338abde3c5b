-- The rows of `raw` with the four numeric columns as finite doubles or null.
SELECT * REPLACE (
    senior_citizen::DOUBLE AS senior_citizen,
    tenure::DOUBLE AS tenure,
    CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly_charges,
    CASE WHEN regexp_full_match(total_charges, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(total_charges AS DOUBLE))
         THEN TRY_CAST(total_charges AS DOUBLE) END AS total_charges
)
FROM raw
