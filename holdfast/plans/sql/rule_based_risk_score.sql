SELECT customer_id,
       (if(contract = 'Month-to-month', 0.35, 0) + if(internet_service = 'Fiber optic', 0.15, 0)
        + if(payment_method = 'Electronic check', 0.15, 0) + if(tenure < 12, 0.25, 0)
        + if(monthly_charges > 80, 0.10, 0) - if(tech_support = 'Yes', 0.15, 0)
        - if(online_security = 'Yes', 0.10, 0))::DOUBLE AS risk_score,
       1 / (1 + exp(-5 * (risk_score - 0.35))) AS probability
FROM {{numeric_subscribers}}
