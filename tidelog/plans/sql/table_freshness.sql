-- Per table: newest logged stamp, newest accepted staged stamp, and the
-- staged files and records not in the log yet.
WITH logged AS (
  SELECT 'erp/sales/ACCOUNT' AS table_path, cdc_filename, cdc_file_seq FROM account_events
  UNION ALL SELECT 'erp/sales/ORDER_LINE', cdc_filename, cdc_file_seq FROM order_line_events
  UNION ALL SELECT 'erp/audit/ACCOUNT_LOG', cdc_filename, cdc_file_seq FROM audit_events
), o AS (
  SELECT *, regexp_extract(file_path, '[^/]*$') AS base,
         regexp_extract(file_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)/[^/]*$', 1) AS tp
  FROM staged_files
  WHERE size_bytes > 0
    AND NOT regexp_matches(regexp_extract(file_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)$', 1), '(^|/)_')
), accepted AS (
  SELECT file_path, tp AS table_path, regexp_extract(base, '(\d{8}-\d{9})', 1) AS stamp FROM o
  WHERE (regexp_matches(base, '^FULLLOAD-\d{8}-\d{9}-LOAD\d{8}\.csv$') OR regexp_matches(base, '^\d{8}-\d{9}\.csv$'))
    AND try_strptime(regexp_extract(base, '(\d{8}-\d{9})', 1), '%Y%m%d-%H%M%S%g') IS NOT NULL
), last_logged AS (
  SELECT table_path, max(substr(cdc_file_seq, 1, 18)) AS last_logged_stamp FROM logged GROUP BY 1
), staged AS (
  SELECT table_path, max(stamp) AS last_staged_stamp FROM accepted GROUP BY 1
), pending AS (
  SELECT a.table_path, count(DISTINCT a.file_path) AS pending_files,
         count(r.file_path) AS pending_records
  FROM accepted a JOIN staged_records r USING (file_path)
  WHERE a.file_path NOT IN (SELECT cdc_filename FROM logged)
  GROUP BY 1
)
SELECT coalesce(l.table_path, s.table_path) AS table_path, last_logged_stamp, last_staged_stamp,
       coalesce(p.pending_files, 0) AS pending_files, coalesce(p.pending_records, 0) AS pending_records
FROM last_logged l FULL OUTER JOIN staged s USING (table_path)
LEFT JOIN pending p ON p.table_path = coalesce(l.table_path, s.table_path)
