WITH correlated AS ${target_correlations}
SELECT 'target_correlation' AS check_name, column_name AS subject, 'r' AS statistic, r AS value FROM correlated
UNION ALL
SELECT 'top_correlation', column_name, 'rank', row_number() OVER (ORDER BY round(r, 12) DESC, column_name) AS place
FROM correlated WHERE r IS NOT NULL QUALIFY place <= 10
UNION ALL
SELECT 'xg_summary', column_name, unnest(['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max']),
       unnest([n_values, mean, std, min_value, q1, median, q3, max_value])
FROM ${describe_xg}
UNION ALL
SELECT 'feature', column_name, 'used', 1 FROM correlated WHERE NOT starts_with(column_name, 'target_')
UNION ALL
SELECT 'missing', column_name, 'count', n_missing FROM ${missing_report}
