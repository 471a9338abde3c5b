WITH known AS (
    SELECT unnest([
        'customer_id', 'gender', 'senior_citizen', 'partner', 'dependents', 'tenure', 'phone_service',
        'multiple_lines', 'internet_service', 'online_security', 'online_backup', 'device_protection',
        'tech_support', 'streaming_tv', 'streaming_movies', 'contract', 'paperless_billing', 'payment_method',
        'monthly_charges', 'total_charges', 'churn'
    ]) AS known_name
),
columns AS MATERIALIZED (
    SELECT file_id, column_position,
           if(column_position = min(column_position) OVER (PARTITION BY file_id, known_name), known_name, NULL) AS role,
           coalesce(role, column_name) AS name,
           list_position(['gender', 'partner', 'dependents', 'contract', 'payment_method', 'internet_service', 'churn'], role) AS coded_no,
           role IS NOT DISTINCT FROM 'total_charges'
               OR inferred_type <> 'text' AND coded_no IS NULL AND role IS DISTINCT FROM 'customer_id' AS is_numeric,
           coalesce(role IN ('tenure', 'monthly_charges', 'total_charges'), false) AS is_scaled
    FROM {{infer_column_types}} LEFT JOIN known ON lower(replace(column_name, '_', '')) = replace(known_name, '_', '')
),
cells AS MATERIALIZED (
    SELECT *, coalesce(number, median(number) OVER whole) AS filled, min(number) OVER whole AS low,
           max(number) OVER whole AS high, dense_rank() OVER (whole ORDER BY value) - 1 AS code
    FROM {{csv_fields}} JOIN columns USING (file_id, column_position)
    WINDOW whole AS (PARTITION BY file_id, column_position)
),
usable AS MATERIALIZED (
    FROM cells SEMI JOIN (
        SELECT file_id FROM cells GROUP BY file_id
        HAVING bool_and(if(is_numeric, filled IS NOT NULL, value IS NOT NULL))
           AND count(DISTINCT role) FILTER (coded_no IS NOT NULL OR is_scaled AND is_numeric) = 10
    ) USING (file_id)
),
features AS (
    SELECT file_id, line_no, 0 AS section, column_position AS place, name AS feature_name,
           CASE WHEN NOT is_scaled THEN filled WHEN high = low THEN 0 ELSE (filled - low) / (high - low) END AS feature_value
    FROM usable WHERE is_numeric
    UNION ALL
    SELECT file_id, line_no, coded_no, 0, name || '_enc', code FROM usable WHERE coded_no <= 3
    UNION ALL
    SELECT file_id, line_no, coded_no, flag.code, name || '=' || flag.value, (usable.code = flag.code)::INT
    FROM usable JOIN (
        SELECT DISTINCT file_id, coded_no, code, value FROM usable WHERE coded_no BETWEEN 4 AND 6 AND code > 0
    ) AS flag USING (file_id, coded_no)
)
SELECT file_id, line_no, row_number() OVER (PARTITION BY file_id, line_no ORDER BY section, place)::INT AS feature_no,
       feature_name, feature_value, label
FROM features JOIN (SELECT file_id, line_no, code::INT AS label FROM usable WHERE role = 'churn') USING (file_id, line_no)
