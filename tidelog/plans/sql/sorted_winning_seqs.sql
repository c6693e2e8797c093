-- Distinct per-ID greatest sequence keys with their ascending rank.
WITH s AS (SELECT DISTINCT max(cdc_file_seq) AS last_seq FROM account_events GROUP BY ID)
SELECT row_number() OVER (ORDER BY last_seq) AS position, last_seq FROM s
