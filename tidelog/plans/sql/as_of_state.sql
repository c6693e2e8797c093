-- ACCOUNT state at the instant 2024-03-15 12:00:00.000, Op as stored.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$') ASC, cdc_filename ASC) AS rn
  FROM account_events
  WHERE cdc_last_modified <= '2024-03-15 12:00:00.000'
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')
