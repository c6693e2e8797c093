-- The key catalog as stored, with row positions.
SELECT CAST(row_number() OVER () AS INTEGER) AS position, TABLE_NAME, COLUMN_NAME FROM key_catalog
