-- A match is stored by the first run that it is a candidate for.
WITH runs(run_no, run_at, dated_from, dated_before) AS (VALUES
    (1, DATE '2023-09-01', DATE '2014-08-01', DATE '2023-08-01'),
    (2, DATE '2024-04-01', DATE '2023-08-01', DATE '2024-08-01'),
    (3, DATE '2024-11-02', DATE '2024-08-01', DATE '2025-08-01'),
    (4, DATE '2025-03-15', DATE '2024-08-01', DATE '2025-08-01'))
SELECT deliveries.* EXCLUDE (delivery_id, fetched_at), run_no
FROM ${complete_deliveries} AS deliveries
JOIN runs ON fetched_at < run_at AND date >= dated_from AND date < dated_before
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY run_no, fetched_at DESC, delivery_id DESC) = 1
