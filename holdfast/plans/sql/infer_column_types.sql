WITH columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_position, unnest(header) AS header_name
    FROM {{csv_files}} WHERE accepted
)
SELECT file_id, column_position, header_name AS column_name,
       CASE WHEN count(line_no) = 0 OR count(number) < count(value) THEN 'text'
            WHEN count(*) FILTER (regexp_full_match(value, ' *[+-]?[0-9]+ *')) = count(*) THEN 'integer'
            ELSE 'float' END AS inferred_type,
       count(line_no) - count(value) AS missing_count
FROM columns LEFT JOIN {{csv_fields}} USING (file_id, column_position)
GROUP BY file_id, column_position, header_name
