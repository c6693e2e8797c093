-- Daily ACCOUNT snapshots of March 2024 with each winner's stored Op.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS d),
ranked AS (
  SELECT d, ID, cdc_file_seq, Op, row_number() OVER (
           PARTITION BY d, ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$') ASC, cdc_filename ASC) AS rn
  FROM account_events, days WHERE make_date(cdc_year, cdc_month, cdc_day) <= d
)
SELECT d AS cdc_snapshot_date, ID, cdc_file_seq, Op AS winner_op
FROM ranked WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')
