-- The 20 ACCOUNT keys with the most distinct events.
WITH ev AS (SELECT DISTINCT ID, cdc_filename, cdc_file_seq FROM account_events WHERE ID IS NOT NULL),
c AS (SELECT ID, count(*) AS events FROM ev GROUP BY ID)
SELECT CAST(row_number() OVER (ORDER BY events DESC, ID ASC) AS INTEGER) AS rank, ID, events
FROM c ORDER BY events DESC, ID ASC LIMIT 20
