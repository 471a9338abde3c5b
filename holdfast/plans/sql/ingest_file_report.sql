SELECT file_id, deployment_id, if(accepted, 'success', 'failed') AS status,
       CASE WHEN accepted IS NULL THEN 'empty' WHEN broken_line IS NOT NULL THEN 'quoting'
            WHEN long_line IS NOT NULL THEN 'too_many_fields' END AS reason,
       coalesce(broken_line, long_line) AS bad_line_no,
       if(accepted, records, NULL) AS row_count,
       if(accepted, len(header), NULL)::INT AS column_count,
       if(accepted, short_records, NULL) AS short_rows
FROM raw_files LEFT JOIN {{csv_files}} USING (file_id)
