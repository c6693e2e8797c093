-- Each order-line event with the latest version of its account stamped at or before it.
WITH o AS (
  SELECT DISTINCT ON (cdc_filename, cdc_file_seq) * FROM order_line_events
), matched AS (
  SELECT o.cdc_filename, o.cdc_file_seq, o.Op, o.ORDER_ID, o.LINE_NO, o.ACCOUNT_ID,
         a.cdc_file_seq AS seq, a.STATUS, a.REGION, coalesce(a.Op IN ('L', 'S', 'I', 'U'), false) AS live,
         row_number() OVER (PARTITION BY o.cdc_filename, o.cdc_file_seq
           ORDER BY a.cdc_file_seq DESC NULLS LAST, regexp_extract(a.cdc_filename, '[^/]*$'), a.cdc_filename) AS r
  FROM o LEFT JOIN account_events a ON a.ID = o.ACCOUNT_ID AND a.cdc_last_modified <= o.cdc_last_modified
)
SELECT cdc_filename, cdc_file_seq, Op, ORDER_ID, LINE_NO, ACCOUNT_ID, CASE WHEN live THEN seq END AS account_seq,
       CASE WHEN live THEN STATUS END AS account_status, CASE WHEN live THEN REGION END AS account_region
FROM matched WHERE r = 1
