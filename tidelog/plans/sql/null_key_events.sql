-- Events of keyed logs with a NULL key column.
SELECT DISTINCT ON (table_path, cdc_filename, cdc_file_seq) * FROM (
  SELECT 'erp/sales/ACCOUNT' AS table_path, cdc_filename, cdc_file_seq, Op FROM account_events WHERE ID IS NULL
  UNION ALL
  SELECT 'erp/sales/ORDER_LINE', cdc_filename, cdc_file_seq, Op FROM order_line_events
  WHERE ORDER_ID IS NULL OR LINE_NO IS NULL)
