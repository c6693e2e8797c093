-- ACCOUNT keys that became live again right after a delete.
WITH ev AS (SELECT DISTINCT ID, cdc_filename, cdc_file_seq, Op FROM account_events WHERE ID IS NOT NULL),
o AS (
  SELECT *, coalesce(Op IN ('L', 'S', 'I', 'U'), false) AS live,
         lag(coalesce(Op IN ('L', 'S', 'I', 'U'), false)) OVER (
           PARTITION BY ID ORDER BY cdc_file_seq, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS prev_live
  FROM ev
)
SELECT ID, count(*) FILTER (WHERE NOT live) AS deletes,
       count(*) FILTER (WHERE live AND prev_live = false) AS revivals,
       max(cdc_file_seq) FILTER (WHERE live AND prev_live = false) AS last_revival_seq
FROM o GROUP BY ID HAVING count(*) FILTER (WHERE live AND prev_live = false) > 0
