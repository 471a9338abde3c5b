WITH used AS (FROM subscribers WHERE contract IS NOT NULL AND churn IS NOT NULL)
SELECT contract, label AS churn, count(*) FILTER (used.churn = label) AS row_count, row_count / count(*) AS row_share
FROM (SELECT *, unnest((SELECT list(DISTINCT churn) FROM used)) AS label FROM used) AS used
GROUP BY contract, label
