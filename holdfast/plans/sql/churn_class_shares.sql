SELECT churn, row_count, (2000 * row_count + total) // (2 * total) / 1000 AS class_share
FROM (
    SELECT churn, count(*) AS row_count, sum(count(*)) OVER () AS total
    FROM subscribers WHERE churn IS NOT NULL GROUP BY churn
)
