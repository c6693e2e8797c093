-- Whether yesterday's snapshot has rows, over a store holding 2024-03-29
-- and 2024-03-30 (both dates of the ACCOUNT log have live keys).
SELECT * FROM (VALUES (DATE '2024-03-29', false), (DATE '2024-03-30', true),
                      (DATE '2024-03-31', true), (DATE '2024-04-01', false)) t(run_date, has_previous)
