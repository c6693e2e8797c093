-- Events and distinct events per table, change day and Op.
WITH logs AS (
  SELECT 'erp/sales/ACCOUNT' AS table_path, * FROM (SELECT Op, cdc_filename, cdc_file_seq, cdc_year, cdc_month, cdc_day FROM account_events)
  UNION ALL SELECT 'erp/sales/ORDER_LINE', Op, cdc_filename, cdc_file_seq, cdc_year, cdc_month, cdc_day FROM order_line_events
  UNION ALL SELECT 'erp/audit/ACCOUNT_LOG', Op, cdc_filename, cdc_file_seq, cdc_year, cdc_month, cdc_day FROM audit_events
)
SELECT table_path, make_date(cdc_year, cdc_month, cdc_day) AS change_day, Op,
       count(*) AS events, count(DISTINCT (cdc_filename, cdc_file_seq)) AS distinct_events
FROM logs GROUP BY ALL
