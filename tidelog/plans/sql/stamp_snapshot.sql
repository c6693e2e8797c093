-- Every ORDER_LINE event marked as a snapshot row of 2024-03-31.
SELECT * REPLACE ('S' AS Op), DATE '2024-03-31' AS cdc_snapshot_date FROM order_line_events
