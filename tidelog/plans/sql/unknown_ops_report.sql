-- Events whose Op is neither live nor D, per table and code.
WITH logs AS (
  SELECT 'erp/sales/ACCOUNT' AS table_path, Op, cdc_filename FROM account_events
  UNION ALL SELECT 'erp/sales/ORDER_LINE', Op, cdc_filename FROM order_line_events
  UNION ALL SELECT 'erp/audit/ACCOUNT_LOG', Op, cdc_filename FROM audit_events
)
SELECT table_path, Op, count(*) AS events, count(DISTINCT cdc_filename) AS files
FROM logs WHERE Op IS NULL OR Op NOT IN ('L', 'S', 'I', 'U', 'D') GROUP BY ALL
