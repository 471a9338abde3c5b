-- For samples that are read in one batch, or none of which comes after its period has closed.
WITH samples AS (FROM metric_samples)
SELECT *, period_start + INTERVAL 120 SECOND + INTERVAL 3 DAY <= max(period_start) OVER (PARTITION BY deployment_id) AS is_closed
FROM {{period_totals}}
