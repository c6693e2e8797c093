-- The 2024-03-30 snapshot as events plus the log rows of 2024-03-31.
WITH ranked AS (
SELECT *, row_number() OVER (
           PARTITION BY ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$') ASC, cdc_filename ASC) AS rn
  FROM account_events
  WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-30'
)
SELECT * EXCLUDE (rn) REPLACE ('S' AS Op) FROM ranked WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')
UNION ALL
SELECT * FROM account_events WHERE make_date(cdc_year, cdc_month, cdc_day) = DATE '2024-03-31'
