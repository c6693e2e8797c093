-- Snapshot of account_events on 2024-03-15 keyed by (ID): per key the event with the greatest
-- sequence key (ties to the smaller file base name), kept when live.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$') ASC, cdc_filename ASC) AS rn
  FROM account_events
  WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-15'
)
SELECT * EXCLUDE (rn) REPLACE ('S' AS Op), DATE '2024-03-15' AS cdc_snapshot_date
FROM ranked
WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')
