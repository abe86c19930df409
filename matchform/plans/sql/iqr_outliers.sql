WITH cells AS ${key_metric_values},
fences AS (
    SELECT metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
    FROM cells GROUP BY metric)
SELECT metric, count(*) AS n_rows, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       q1, q3, lower_fence, upper_fence, count(*) FILTER (value < lower_fence OR value > upper_fence) AS n_outliers,
       100 * n_outliers / n_rows AS percent_outliers
FROM cells JOIN fences USING (metric)
GROUP BY metric, q1, q3, lower_fence, upper_fence
