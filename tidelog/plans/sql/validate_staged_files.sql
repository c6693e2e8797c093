-- Every staged object classified as load, change, ignored or rejected.
WITH o AS (
  SELECT file_path, size_bytes,
         regexp_extract(file_path, '[^/]*$') AS base,
         regexp_extract(file_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)/[^/]*$', 1) AS table_path,
         regexp_matches(regexp_extract(file_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)$', 1), '(^|/)_') AS hidden
  FROM staged_files
), f AS (
  SELECT *, CASE WHEN regexp_matches(base, '^FULLLOAD-\d{8}-\d{9}-LOAD\d{8}\.csv$') THEN 'load'
                 WHEN regexp_matches(base, '^\d{8}-\d{9}\.csv$') THEN 'change' END AS form,
         regexp_extract(base, '(\d{8}-\d{9})', 1) AS s
  FROM o
), v AS (SELECT *, try_strptime(s, '%Y%m%d-%H%M%S%g') IS NOT NULL AS ok FROM f)
SELECT file_path, table_path,
       CASE WHEN size_bytes = 0 OR hidden THEN 'ignored' WHEN form IS NOT NULL AND ok THEN form ELSE 'rejected' END AS kind,
       CASE WHEN NOT (size_bytes = 0 OR hidden) AND form IS NOT NULL AND ok THEN s END AS stamp,
       CASE WHEN size_bytes = 0 OR hidden OR (form IS NOT NULL AND ok) THEN NULL
            WHEN form IS NOT NULL THEN 'bad_stamp' ELSE 'bad_name' END AS reason
FROM v
