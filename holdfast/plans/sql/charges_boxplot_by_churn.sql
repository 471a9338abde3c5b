WITH charges AS (SELECT churn, monthly_charges AS x FROM subscribers WHERE churn IS NOT NULL AND isfinite(x)),
boxes AS (
    SELECT churn, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) - 1e-9 AS low_fence, q3 + 1.5 * (q3 - q1) + 1e-9 AS high_fence
    FROM charges GROUP BY churn
)
SELECT churn, count(*) AS row_count, q1, median_value, q3,
       least(min(x) FILTER (x >= low_fence), q1) AS whisker_low,
       greatest(max(x) FILTER (x <= high_fence), q3) AS whisker_high,
       count(*) FILTER (x < low_fence) AS outliers_low, count(*) FILTER (x > high_fence) AS outliers_high
FROM charges JOIN boxes USING (churn) GROUP BY churn, q1, median_value, q3
