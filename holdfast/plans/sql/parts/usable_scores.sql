-- DuckDB drops a range test that a file's statistics satisfy, and those leave NaN out.
FROM holdout_scores WHERE actual IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
