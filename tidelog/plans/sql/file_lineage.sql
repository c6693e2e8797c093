-- Source files of the ACCOUNT log with base name, table path and rows.
SELECT cdc_filename,
       regexp_extract(cdc_filename, '[^/]*$') AS file_name,
       regexp_extract(cdc_filename, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/(.*)/[^/]*$', 1) AS table_path,
       count(*) AS rows
FROM account_events GROUP BY cdc_filename
