WITH samples AS (FROM metric_samples)
FROM {{period_totals}}
