-- Tables of the lake with their catalog key and 2024-03-31 snapshot size.
WITH cat AS (
  SELECT TABLE_NAME, COLUMN_NAME, min(p) AS p
  FROM (SELECT *, row_number() OVER () AS p FROM key_catalog) GROUP BY 1, 2
), keys AS (
  SELECT TABLE_NAME, list(COLUMN_NAME ORDER BY p) AS key_columns FROM cat GROUP BY 1
), a AS (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY cdc_file_seq DESC,
           regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS rn
  FROM account_events WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-31'
), o AS (
  SELECT *, row_number() OVER (PARTITION BY ORDER_ID, LINE_NO ORDER BY cdc_file_seq DESC,
           regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS rn
  FROM order_line_events WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-31'
)
SELECT t.table_path, coalesce(k.key_columns, CAST([] AS VARCHAR[])) AS key_columns,
       k.key_columns IS NOT NULL AS keyed, t.snapshot_rows
FROM (
  SELECT 'erp/sales/ACCOUNT' AS table_path, 'ACCOUNT' AS table_name,
         (SELECT count(*) FROM a WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')) AS snapshot_rows
  UNION ALL
  SELECT 'erp/sales/ORDER_LINE', 'ORDER_LINE',
         (SELECT count(*) FROM o WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U'))
  UNION ALL
  SELECT 'erp/audit/ACCOUNT_LOG', 'ACCOUNT_LOG',
         (SELECT count(*) FROM audit_events
          WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-31' AND Op IN ('L', 'S', 'I', 'U'))
) t LEFT JOIN keys k ON k.TABLE_NAME = t.table_name
