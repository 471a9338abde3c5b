-- The rows of `applied`, filled and scaled by the medians and ranges of the rows of `fitted` with the same `grp`.
WITH learned AS (
    SELECT grp, median(senior_citizen) AS senior_mid,
           median(tenure) AS tenure_mid, min(tenure) AS tenure_low, max(tenure) AS tenure_high,
           median(monthly_charges) AS monthly_mid, min(monthly_charges) AS monthly_low,
           max(monthly_charges) AS monthly_high,
           median(total_charges) AS total_mid, min(total_charges) AS total_low, max(total_charges) AS total_high
    FROM fitted GROUP BY grp
)
SELECT applied.* REPLACE (
    coalesce(senior_citizen, senior_mid) AS senior_citizen,
    if(tenure_high = tenure_low, 0,
       (coalesce(tenure, tenure_mid) - tenure_low) / (tenure_high - tenure_low)) AS tenure,
    if(monthly_high = monthly_low, 0,
       (coalesce(monthly_charges, monthly_mid) - monthly_low) / (monthly_high - monthly_low)) AS monthly_charges,
    if(total_high = total_low, 0,
       (coalesce(total_charges, total_mid) - total_low) / (total_high - total_low)) AS total_charges
)
FROM applied JOIN learned ON applied.grp = learned.grp
