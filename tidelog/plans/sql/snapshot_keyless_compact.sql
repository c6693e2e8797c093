-- Live audit events of March 2024, copies of one event counted once.
SELECT DISTINCT ON (cdc_filename, cdc_file_seq) * REPLACE ('S' AS Op), DATE '2024-03-31' AS cdc_snapshot_date
FROM audit_events WHERE Op IN ('L', 'S', 'I', 'U') AND make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-31'
