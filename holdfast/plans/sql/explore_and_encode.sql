SELECT COLUMNS(lambda name: name NOT IN ('contract', 'payment_method', 'internet_service')),
       CASE WHEN tenure <= 12 / 72 + 1e-12 THEN 'New (0-12mo)'
            WHEN tenure <= 36 / 72 + 1e-12 THEN 'Established (13-36mo)'
            WHEN tenure <= 60 / 72 + 1e-12 THEN 'Loyal (37-60mo)'
            ELSE 'Veteran (60mo+)' END AS tenure_group
FROM {{encoded_subscribers}}
