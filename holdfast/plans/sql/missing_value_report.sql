SELECT column_name, count(*) FILTER (missing) AS missing_count, missing_count / count(*) AS missing_share
FROM (SELECT COLUMNS(*) IS NULL AS "\0" FROM {{numeric_subscribers}}) UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
GROUP BY column_name HAVING missing_count > 0
