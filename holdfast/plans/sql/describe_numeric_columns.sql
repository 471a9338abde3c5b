SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM {{padded_subscribers}} UNPIVOT INCLUDE NULLS (value FOR column_name IN (senior_citizen, tenure, monthly_charges))
GROUP BY column_name
