SELECT column_name, count(*) FILTER (is_missing) AS n_missing, count(*) AS n_rows, 100 * n_missing / n_rows AS percent_missing,
       (sum(n_missing) OVER ())::BIGINT AS total_missing
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM ${modeling_table}) ON COLUMNS(*) INTO NAME column_name VALUE is_missing)
GROUP BY column_name
HAVING n_missing > 0
