-- Position of each 2024-03-31 ACCOUNT snapshot row in key string order.
WITH ranked AS (
SELECT *, row_number() OVER (
           PARTITION BY ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$') ASC, cdc_filename ASC) AS rn
  FROM account_events
  WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-31'
)
SELECT row_number() OVER (ORDER BY ID ASC NULLS FIRST) AS position, ID, cdc_file_seq
FROM ranked WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')
