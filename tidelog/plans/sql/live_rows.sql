-- ACCOUNT events whose Op is one of the four live codes.
SELECT * FROM account_events WHERE Op IN ('L', 'S', 'I', 'U')
