-- Per recorded file of the three logs: rows, distinct events, copies,
-- sequence range and live rows.
WITH logs AS (
  SELECT Op, cdc_filename, cdc_file_seq FROM account_events
  UNION ALL SELECT Op, cdc_filename, cdc_file_seq FROM order_line_events
  UNION ALL SELECT Op, cdc_filename, cdc_file_seq FROM audit_events
), per_seq AS (
  SELECT cdc_filename, cdc_file_seq, count(*) AS n FROM logs GROUP BY ALL
)
SELECT l.cdc_filename,
       regexp_extract(l.cdc_filename, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)/[^/]*$', 1) AS table_path,
       count(*) AS rows,
       count(DISTINCT l.cdc_file_seq) AS distinct_rows,
       (SELECT max(n) FROM per_seq p WHERE p.cdc_filename = l.cdc_filename) AS copies,
       min(l.cdc_file_seq) AS first_seq, max(l.cdc_file_seq) AS last_seq,
       count(*) FILTER (WHERE Op IN ('L', 'S', 'I', 'U')) AS live_rows
FROM logs l GROUP BY l.cdc_filename
