-- Greatest sequence key per (ORDER_ID, LINE_NO).
SELECT ORDER_ID, LINE_NO, max(cdc_file_seq) AS last_seq FROM order_line_events GROUP BY ORDER_ID, LINE_NO
