-- Live order lines on 2024-03-31 whose account is absent that day.
WITH ol AS (
  SELECT *, row_number() OVER (PARTITION BY ORDER_ID, LINE_NO
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS rn
  FROM order_line_events WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-31'
), acc AS (
  SELECT *, row_number() OVER (PARTITION BY ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS rn
  FROM account_events WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-31'
), live_acc AS (SELECT ID FROM acc WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U') AND ID IS NOT NULL)
SELECT ORDER_ID, LINE_NO, ACCOUNT_ID FROM ol
WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')
  AND (ACCOUNT_ID IS NULL OR ACCOUNT_ID NOT IN (SELECT ID FROM live_acc))
