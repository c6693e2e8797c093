-- Keyless snapshot of the audit log on 2024-03-31: every live event.
SELECT * REPLACE ('S' AS Op), DATE '2024-03-31' AS cdc_snapshot_date
FROM audit_events
WHERE make_date(cdc_year, cdc_month, cdc_day) <= DATE '2024-03-31' AND Op IN ('L', 'S', 'I', 'U')
