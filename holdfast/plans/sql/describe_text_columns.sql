SELECT column_name, sum(copies)::BIGINT AS value_count, count(value) AS distinct_count,
       first(value ORDER BY copies DESC, value) AS top_value, nullif(max(copies), 0) AS top_count
FROM (SELECT column_name, value, count(value) AS copies FROM {{subscriber_texts}} GROUP BY ALL)
GROUP BY column_name
