-- The winning event of every ACCOUNT key, deletes included.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$') ASC, cdc_filename ASC) AS rn
  FROM account_events
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
