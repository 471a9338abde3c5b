-- Each upload is measured as if it were a run whose test rows had been scored.
WITH raw AS MATERIALIZED (SELECT record_id AS row_id, * FROM subscriber_uploads WHERE churn IN ('Yes', 'No')),
holdout_scores AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY deployment_id, uploaded_at) AS run_id, deployment_id, uploaded_at, model_name,
           (churn = 'Yes')::INT AS actual, round(probability, 9) AS probability
    FROM (
        SELECT 'LogisticRegression' AS model_name, * FROM {{logistic_scores}}
        UNION ALL BY NAME
        SELECT 'RandomForest' AS model_name, * FROM {{forest_scores}}
    )
)
SELECT * EXCLUDE (run_id, test_rows)
FROM (
    SELECT run_id, deployment_id, uploaded_at, model_name,
           count(*) AS labelled_rows, avg(actual) AS churn_rate, avg(probability) AS mean_probability
    FROM holdout_scores GROUP BY ALL
) JOIN {{evaluate_and_log_metrics}} USING (run_id, model_name)
