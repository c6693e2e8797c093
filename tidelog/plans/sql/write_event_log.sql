-- ORDER_LINE events read back after two appends: every row, repeats kept.
SELECT * FROM order_line_events
