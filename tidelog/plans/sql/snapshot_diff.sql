-- ACCOUNT keys inserted, deleted or updated between 2024-03-30 and 2024-03-31.
WITH r AS (
  SELECT d, ID, cdc_file_seq, Op, row_number() OVER (PARTITION BY d, ID
           ORDER BY cdc_file_seq DESC, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS rn
  FROM account_events, (VALUES (DATE '2024-03-30'), (DATE '2024-03-31')) t(d)
  WHERE make_date(cdc_year, cdc_month, cdc_day) <= d
), s AS (SELECT d, ID, cdc_file_seq FROM r WHERE rn = 1 AND Op IN ('L', 'S', 'I', 'U')),
o AS (SELECT ID, cdc_file_seq AS old_seq FROM s WHERE d = DATE '2024-03-30'),
n AS (SELECT ID, cdc_file_seq AS new_seq FROM s WHERE d = DATE '2024-03-31')
SELECT coalesce(o.ID, n.ID) AS ID,
       CASE WHEN o.old_seq IS NULL THEN 'inserted' WHEN n.new_seq IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       old_seq, new_seq
FROM o FULL OUTER JOIN n ON o.ID IS NOT DISTINCT FROM n.ID
WHERE old_seq IS DISTINCT FROM new_seq
