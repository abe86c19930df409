WITH overview AS ${dataset_overview}
SELECT 'overview' AS check_name, '' AS league, '' AS subject,
       unnest(['rows', 'columns', 'teams', 'first_date', 'last_date']) AS statistic,
       unnest([n_rows, n_columns, n_teams, floor(epoch(first_date)), floor(epoch(last_date))]) AS value
FROM overview
UNION ALL
SELECT 'missing', '', column_name, unnest(['count', 'percent']), unnest([n_missing, percent_missing])
FROM ${missing_report}
UNION ALL
SELECT 'outliers', '', metric, unnest(['min', 'max', 'count', 'percent']),
       unnest([min_value, max_value, n_outliers, percent_outliers])
FROM ${iqr_outliers}
UNION ALL
SELECT 'rolling_range', '', concat('rolling_xg_', window_size), 'count', count(*) FILTER (rolling_xg > 5)
FROM ${build_features}
GROUP BY window_size
UNION ALL
SELECT 'games', '', '', unnest(['min', 'max']), unnest([min_games, max_games]) FROM overview
UNION ALL
SELECT 'unusual_team', league, team, 'games', games FROM ${unusual_teams}
