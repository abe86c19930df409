SELECT competition AS league, column_name, count(*) FILTER (is_missing) AS n_missing, count(*) AS n_rows,
       100 * n_missing / n_rows AS percent_missing
FROM (UNPIVOT (SELECT league AS competition, COLUMNS(*) IS NULL FROM ${finite_feed})
      ON COLUMNS(* EXCLUDE competition) INTO NAME column_name VALUE is_missing)
GROUP BY competition, column_name
HAVING n_missing > 0
