-- Order lines missing from the latest full load yet live on 2024-03-31.
WITH loads AS (
  SELECT * FROM order_line_events
  WHERE Op = 'L' AND regexp_matches(regexp_extract(cdc_filename, '[^/]*$'), '^FULLLOAD-\d{8}-\d{9}-LOAD\d{8}\.csv$')
), latest AS (
  SELECT * FROM loads WHERE substr(cdc_file_seq, 1, 18) = (SELECT max(substr(cdc_file_seq, 1, 18)) FROM loads)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ORDER_ID, LINE_NO
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS rn
  FROM order_line_events WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-31'
), snap AS (SELECT * FROM ranked WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')),
earlier AS (
  SELECT DISTINCT ORDER_ID, LINE_NO FROM order_line_events
  WHERE cdc_file_seq < (SELECT min(cdc_file_seq) FROM latest)
)
SELECT s.ORDER_ID, s.LINE_NO, s.cdc_file_seq AS last_seq FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM latest l
                  WHERE l.ORDER_ID IS NOT DISTINCT FROM s.ORDER_ID AND l.LINE_NO IS NOT DISTINCT FROM s.LINE_NO)
  AND EXISTS (SELECT 1 FROM earlier e
              WHERE e.ORDER_ID IS NOT DISTINCT FROM s.ORDER_ID AND e.LINE_NO IS NOT DISTINCT FROM s.LINE_NO)
