WITH raw AS (FROM subscribers), fitted AS (SELECT 0 AS grp, * FROM {{complete_rows}}), applied AS (FROM fitted)
SELECT * EXCLUDE (grp) FROM {{encoded_rows}}
