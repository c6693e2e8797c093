-- Events stored more than once in a log.
WITH logs AS (
  SELECT 'erp/sales/ACCOUNT' AS table_path, cdc_filename, cdc_file_seq FROM account_events
  UNION ALL SELECT 'erp/sales/ORDER_LINE', cdc_filename, cdc_file_seq FROM order_line_events
  UNION ALL SELECT 'erp/audit/ACCOUNT_LOG', cdc_filename, cdc_file_seq FROM audit_events
)
SELECT table_path, cdc_filename, cdc_file_seq, count(*) AS copies FROM logs GROUP BY ALL HAVING count(*) > 1
