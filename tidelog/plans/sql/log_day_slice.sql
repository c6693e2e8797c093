-- ACCOUNT events of change days 2024-03-10 to 2024-03-12.
SELECT * FROM account_events
WHERE make_date(cdc_year, cdc_month, cdc_day) BETWEEN DATE '2024-03-10' AND DATE '2024-03-12'
