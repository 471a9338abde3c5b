SELECT run_id, model_name, cell.actual, cell.predicted,
       count(*) FILTER (scores.actual = cell.actual AND (probability > 0.5)::INT = cell.predicted) AS row_count
FROM {{usable_scores}} AS scores, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(actual, predicted)
GROUP BY ALL
