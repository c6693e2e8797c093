-- Live ACCOUNT keys per day of March 2024 with appeared and vanished keys.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-02-29', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS d),
r AS (
  SELECT d, ID, Op, row_number() OVER (PARTITION BY d, ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS rn
  FROM account_events, days WHERE make_date(cdc_year, cdc_month, cdc_day) <= d
), s AS (SELECT d, ID FROM r WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U'))
SELECT days.d AS snapshot_date,
       (SELECT count(*) FROM s WHERE s.d = days.d) AS live_keys,
       (SELECT count(*) FROM s a WHERE a.d = days.d AND NOT EXISTS
          (SELECT 1 FROM s b WHERE b.d = days.d - 1 AND b.ID IS NOT DISTINCT FROM a.ID)) AS appeared,
       (SELECT count(*) FROM s a WHERE a.d = days.d - 1 AND NOT EXISTS
          (SELECT 1 FROM s b WHERE b.d = days.d AND b.ID IS NOT DISTINCT FROM a.ID)) AS vanished
FROM days WHERE days.d >= DATE '2024-03-01'
