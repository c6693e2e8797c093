-- Keys for which the full load of 2024-03-15 and the state before it disagree.
WITH loaded AS (
  SELECT * FROM order_line_events WHERE Op = 'L' AND make_date(cdc_year, cdc_month, cdc_day) = DATE '2024-03-15'
), l AS (
  SELECT * FROM loaded
  QUALIFY row_number() OVER (PARTITION BY ORDER_ID, LINE_NO ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$')) = 1
), s AS (
  SELECT * FROM (
    SELECT * FROM order_line_events WHERE cdc_file_seq < (SELECT min(cdc_file_seq) FROM loaded)
    QUALIFY row_number() OVER (PARTITION BY ORDER_ID, LINE_NO ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$')) = 1
  ) WHERE Op IN ('L', 'S', 'I', 'U')
), j AS (
  SELECT CASE WHEN l.cdc_file_seq IS NULL THEN s.ORDER_ID ELSE l.ORDER_ID END AS ORDER_ID,
         CASE WHEN l.cdc_file_seq IS NULL THEN s.LINE_NO ELSE l.LINE_NO END AS LINE_NO,
         s.cdc_file_seq AS state_seq, l.cdc_file_seq AS load_seq,
         list_filter([CASE WHEN s.ACCOUNT_ID IS DISTINCT FROM l.ACCOUNT_ID THEN 'ACCOUNT_ID' END, CASE WHEN s.SKU IS DISTINCT FROM l.SKU THEN 'SKU' END,
           CASE WHEN s.QTY IS DISTINCT FROM l.QTY THEN 'QTY' END, CASE WHEN s.UNIT_PRICE IS DISTINCT FROM l.UNIT_PRICE THEN 'UNIT_PRICE' END,
           CASE WHEN s.STATE IS DISTINCT FROM l.STATE THEN 'STATE' END], lambda x: x IS NOT NULL) AS d
  FROM s FULL JOIN l ON s.ORDER_ID IS NOT DISTINCT FROM l.ORDER_ID AND s.LINE_NO IS NOT DISTINCT FROM l.LINE_NO
)
SELECT ORDER_ID, LINE_NO, CASE WHEN load_seq IS NULL THEN 'only_state' WHEN state_seq IS NULL THEN 'only_load' ELSE 'different' END AS finding,
       CASE WHEN load_seq IS NULL OR state_seq IS NULL THEN []::VARCHAR[] ELSE d END AS differing, state_seq, load_seq
FROM j WHERE load_seq IS NULL OR state_seq IS NULL OR len(d) > 0
