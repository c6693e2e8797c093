-- Every version of every ACCOUNT key with its validity interval.
WITH ev AS (SELECT DISTINCT ID, cdc_filename, cdc_file_seq, Op, cdc_last_modified FROM account_events WHERE ID IS NOT NULL)
SELECT ID, cdc_filename, cdc_file_seq, Op, coalesce(Op IN ('L', 'S', 'I', 'U'), false) AS live,
       cdc_last_modified AS valid_from,
       lead(cdc_last_modified) OVER (
         PARTITION BY ID ORDER BY cdc_file_seq, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS valid_to
FROM ev
