-- Landing lag of each accepted file after its stamp read as UTC.
WITH o AS (
  SELECT *, regexp_extract(file_path, '[^/]*$') AS base,
         regexp_extract(file_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)/[^/]*$', 1) AS table_path
  FROM staged_files
  WHERE size_bytes > 0
    AND NOT regexp_matches(regexp_extract(file_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)$', 1), '(^|/)_')
), accepted AS (
  SELECT *, CASE WHEN regexp_matches(base, '^FULLLOAD-') THEN 'load' ELSE 'change' END AS kind,
         regexp_extract(base, '(\d{8}-\d{9})', 1) AS stamp
  FROM o
  WHERE (regexp_matches(base, '^FULLLOAD-\d{8}-\d{9}-LOAD\d{8}\.csv$') OR regexp_matches(base, '^\d{8}-\d{9}\.csv$'))
    AND try_strptime(regexp_extract(base, '(\d{8}-\d{9})', 1), '%Y%m%d-%H%M%S%g') IS NOT NULL
)
SELECT file_path, table_path, stamp,
       (epoch_us(landed_at) - epoch_us(CAST(strptime(stamp, '%Y%m%d-%H%M%S%g') AS TIMESTAMP))) / 1e6 AS lag_seconds,
       CAST(timezone('UTC', landed_at) AS DATE) > CAST(strptime(stamp, '%Y%m%d-%H%M%S%g') AS DATE) AS late
FROM accepted
