SELECT tenure_group, contract, count(*) AS row_count, count(*) FILTER (churn = 'Yes') AS churned,
       churned / row_count AS churn_rate, avg(monthly_charges) AS mean_monthly_charges,
       coalesce(sum(monthly_charges) FILTER (churn = 'Yes'), 0) AS lost_monthly_charges
FROM {{numeric_subscribers}} JOIN {{tenure_groups}} ON tenure BETWEEN first_month AND last_month
WHERE contract IS NOT NULL AND churn IN ('Yes', 'No')
GROUP BY tenure_group, contract
