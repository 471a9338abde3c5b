SELECT file_id, any_value(header) AS header,
       min(line_no) FILTER (fields IS NULL) AS broken_line,
       min(line_no) FILTER (len(fields) > len(header)) AS long_line,
       broken_line IS NULL AND long_line IS NULL AS accepted,
       count(*) - 1 AS records, count(*) FILTER (len(fields) < len(header)) AS short_records
FROM {{csv_lines}} JOIN (SELECT file_id, fields AS header FROM {{csv_lines}} WHERE is_header) USING (file_id)
GROUP BY file_id
