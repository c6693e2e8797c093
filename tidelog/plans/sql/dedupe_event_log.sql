-- One row per distinct (cdc_filename, cdc_file_seq) of the ACCOUNT log.
SELECT DISTINCT ON (cdc_filename, cdc_file_seq) * FROM account_events
