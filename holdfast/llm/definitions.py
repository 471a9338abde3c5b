"""DuckDB reference queries that the tests compare job output against. They are not designed to scale."""

# The per-document counts that ``line_rule_verdicts`` returns alongside its filter decision.
TEXT_COUNTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING) AS run
    FROM words
),
repeated AS (FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
covered AS (SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""

# The expected output of ``archive_pages``, assuming unique page IDs.
ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(hex, place // 4 * 5 + 1, 5))::INT >> (15 - place % 4 * 5) & 31)
           ]
           FOR place IN range(32)
       ], '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM payloads
"""
