SELECT deployment_id, count(*) FILTER (status = 'success') AS files_loaded,
       count(*) FILTER (status = 'failed') AS files_failed, coalesce(sum(row_count), 0)::BIGINT AS rows_loaded,
       first(file_id ORDER BY modified_at DESC, file_id DESC) FILTER (status = 'success') AS current_file_id
FROM {{ingest_file_report}} JOIN raw_files USING (file_id, deployment_id) GROUP BY deployment_id
