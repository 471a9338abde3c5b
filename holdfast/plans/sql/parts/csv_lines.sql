-- The lines that are not empty, with their unquoted `fields`, which are null if the quoting is broken.
SELECT file_id, line_no, text, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           if(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[1:-2])
           FOR field IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),')
       ] END AS fields
FROM (SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS text FROM raw_lines)
WHERE text <> ''
