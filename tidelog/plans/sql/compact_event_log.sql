-- The ACCOUNT log with one event of each key before 2024-03-15: its last.
SELECT * FROM account_events WHERE make_date(cdc_year, cdc_month, cdc_day) >= DATE '2024-03-15'
UNION ALL
SELECT * FROM (
  SELECT * FROM account_events WHERE make_date(cdc_year, cdc_month, cdc_day) < DATE '2024-03-15'
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) = 1
)
