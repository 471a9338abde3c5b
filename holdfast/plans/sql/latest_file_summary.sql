WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY deployment_id) AS file_versions FROM raw_files
    QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY modified_at DESC, file_id DESC) = 1
),
sizes AS (SELECT file_id, sum(strlen(line_text) + 1) AS bytes FROM raw_lines GROUP BY file_id),
shapes AS (
    SELECT file_id, count(*) - 1 AS records, string_split(arg_min(text, line_no), '"') AS stretches
    FROM {{csv_lines}} GROUP BY file_id
)
SELECT deployment_id, file_id, object_key, modified_at, file_versions, coalesce(bytes, 0)::BIGINT AS size_bytes,
       coalesce(records, 0) AS row_count,
       -- Every second stretch between quotes lies outside them.
       coalesce(len(string_split(array_to_string(stretches[1:-1:2], ''), ',')), 0)::INT AS column_count
FROM newest LEFT JOIN sizes USING (file_id) LEFT JOIN shapes USING (file_id)
