-- Both dates of a store holding the 2024-03-30 and 2024-03-31 snapshots.
WITH ranked AS (
  SELECT *, d AS cdc_snapshot_date, row_number() OVER (
           PARTITION BY d, ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$') ASC, cdc_filename ASC) AS rn
  FROM account_events, (VALUES (DATE '2024-03-30'), (DATE '2024-03-31')) t(d)
  WHERE make_date(cdc_year, cdc_month, cdc_day) <= d
)
SELECT * EXCLUDE (rn, d) REPLACE ('S' AS Op) FROM ranked WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')
