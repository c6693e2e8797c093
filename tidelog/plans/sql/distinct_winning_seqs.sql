-- Distinct per-ID greatest sequence keys of the ACCOUNT log.
SELECT DISTINCT max(cdc_file_seq) AS last_seq FROM account_events GROUP BY ID
