-- Stamp, validity and timestamp text of every load- or change-shaped name.
WITH f AS (
  SELECT file_path, regexp_extract(file_path, '[^/]*$') AS base FROM staged_files
), s AS (
  SELECT file_path, regexp_extract(base, '(\d{8}-\d{9})', 1) AS stamp FROM f
  WHERE regexp_matches(base, '^FULLLOAD-\d{8}-\d{9}-LOAD\d{8}\.csv$') OR regexp_matches(base, '^\d{8}-\d{9}\.csv$')
)
SELECT file_path, stamp, try_strptime(stamp, '%Y%m%d-%H%M%S%g') IS NOT NULL AS valid,
       strftime(try_strptime(stamp, '%Y%m%d-%H%M%S%g'), '%Y-%m-%d %H:%M:%S.%g') AS cdc_last_modified
FROM s
