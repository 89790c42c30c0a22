"""Check SQL (DuckDB dialect) for the landing jobs: what each job returns, used by the tests.

Fields are counted as commas outside quoted segments plus one; a line is
well formed when its quotes pair up and its count equals its header's.
"""

_PARSED_LINES = r"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM landing_lines),
h AS (SELECT file_name, regexp_replace(text, '^' || chr(65279), '') AS header FROM l WHERE line_no = 1),
d AS (SELECT l.file_name, l.line_no, l.text, h.header FROM l JOIN h USING (file_name)
      WHERE l.line_no > 1 AND l.text <> '' AND l.text <> h.header),
p AS (
  SELECT *, regexp_replace(regexp_replace(file_name, '^.*/', ''), '\.csv$', '') AS stem,
         (length(text) - length(replace(text, '"', ''))) % 2 = 0 AS balanced,
         length(regexp_replace(text, '"[^"]*"', '', 'g'))
           - length(replace(regexp_replace(text, '"[^"]*"', '', 'g'), ',', '')) + 1 AS nf,
         length(regexp_replace(header, '"[^"]*"', '', 'g'))
           - length(replace(regexp_replace(header, '"[^"]*"', '', 'g'), ',', '')) + 1 AS hf
  FROM d)
"""

FEATURE_LANDING_INGEST_SQL = _PARSED_LINES + """
SELECT stem, count(*) AS rows FROM p WHERE balanced AND nf = hf GROUP BY stem
"""

LANDING_STREAM_INGEST_SQL = FEATURE_LANDING_INGEST_SQL

LANDING_QUARANTINE_SQL = _PARSED_LINES + """
SELECT file_name, line_no, text AS line,
       CASE WHEN NOT balanced THEN 'unbalanced_quote' ELSE 'field_count' END AS reason
FROM p WHERE NOT (balanced AND nf = hf)
"""
