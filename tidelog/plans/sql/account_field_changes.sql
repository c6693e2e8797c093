-- Columns that differ between two live events of an account that follow each other.
WITH ev AS (
  SELECT DISTINCT ON (ID, cdc_filename, cdc_file_seq) *, coalesce(Op IN ('L', 'S', 'I', 'U'), false) AS live
  FROM account_events WHERE ID IS NOT NULL
), pairs AS (
  SELECT *, lag(ev) OVER (PARTITION BY ID ORDER BY cdc_file_seq, regexp_extract(cdc_filename, '[^/]*$'), cdc_filename) AS old FROM ev
), fields AS (
  SELECT ID, cdc_filename, cdc_file_seq, cdc_last_modified AS changed_at, unnest([
    {'c': 'NAME', 'o': old.NAME, 'n': NAME}, {'c': 'STATUS', 'o': old.STATUS, 'n': STATUS},
    {'c': 'BALANCE', 'o': old.BALANCE, 'n': BALANCE}, {'c': 'CURRENCY', 'o': old.CURRENCY, 'n': CURRENCY},
    {'c': 'REGION', 'o': old.REGION, 'n': REGION}, {'c': 'NOTES', 'o': old.NOTES, 'n': NOTES},
    {'c': 'UPDATED_AT', 'o': old.UPDATED_AT, 'n': UPDATED_AT}, {'c': 'EMAIL', 'o': old.EMAIL, 'n': EMAIL}]) AS f
  FROM pairs WHERE live AND old.live
)
SELECT ID, cdc_filename, cdc_file_seq, f.c AS column_name, f.o AS old_value, f.n AS new_value, changed_at
FROM fields WHERE f.o IS DISTINCT FROM f.n
