-- Each change day of the ACCOUNT log as zero-padded text.
SELECT DISTINCT cdc_year, cdc_month, cdc_day,
       strftime(make_date(cdc_year, cdc_month, cdc_day), '%Y-%m-%d') AS change_date
FROM account_events
