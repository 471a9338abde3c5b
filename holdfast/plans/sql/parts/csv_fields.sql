-- One row per record and header column of the accepted files.
SELECT file_id, line_no, column_position, header[column_position] AS column_name,
       CASE WHEN fields[column_position] NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', 'N/A', 'NA', 'n/a', '<NA>', 'NULL', 'null', 'None',
           'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) THEN fields[column_position] END AS value,
       CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS number
FROM (
    SELECT *, generate_subscripts(header, 1) AS column_position
    FROM {{csv_lines}} JOIN {{csv_files}} USING (file_id) WHERE accepted AND NOT is_header
)
