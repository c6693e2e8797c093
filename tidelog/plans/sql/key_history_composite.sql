-- Every version of every (ORDER_ID, LINE_NO) with its validity interval.
WITH ev AS (
  SELECT DISTINCT ORDER_ID, LINE_NO, cdc_filename, cdc_file_seq, Op, cdc_last_modified FROM order_line_events
  WHERE ORDER_ID IS NOT NULL AND LINE_NO IS NOT NULL
)
SELECT ORDER_ID, LINE_NO, cdc_filename, cdc_file_seq, Op, coalesce(Op IN ('L', 'S', 'I', 'U'), false) AS live,
       cdc_last_modified AS valid_from,
       lead(cdc_last_modified) OVER (
         PARTITION BY ORDER_ID, LINE_NO ORDER BY cdc_file_seq, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS valid_to
FROM ev
