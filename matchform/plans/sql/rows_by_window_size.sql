-- Each row of a relation named modeling, once per window size.
SELECT game_id, is_home, window_size, league, team, date, opponent, gameweek,
       list_extract(list_value(*COLUMNS('^rolling_xg_[4-8]')), window_size - 3) AS rolling_xg,
       list_extract(list_value(*COLUMNS('^rolling_xg_conceded_[4-8]')), window_size - 3) AS rolling_xg_conceded,
       list_extract(list_value(*COLUMNS('^rolling_np_xg_[4-8]')), window_size - 3) AS rolling_np_xg,
       list_extract(list_value(*COLUMNS('^rolling_np_xg_conceded_[4-8]')), window_size - 3) AS rolling_np_xg_conceded,
       list_extract(list_value(*COLUMNS('^rolling_goals_[4-8]')), window_size - 3) AS rolling_goals,
       list_extract(list_value(*COLUMNS('^rolling_goals_conceded_[4-8]')), window_size - 3) AS rolling_goals_conceded,
       list_extract(list_value(*COLUMNS('^rolling_ppda_[4-8]')), window_size - 3) AS rolling_ppda,
       list_extract(list_value(*COLUMNS('^rolling_ppda_conceded_[4-8]')), window_size - 3) AS rolling_ppda_conceded,
       list_extract(list_value(*COLUMNS('^rolling_deep_completions_[4-8]')), window_size - 3) AS rolling_deep_completions,
       list_extract(list_value(*COLUMNS('^rolling_deep_completions_conceded_[4-8]')), window_size - 3) AS rolling_deep_completions_conceded,
       relative_xg, relative_np_xg, relative_goals, relative_ppda, relative_deep_completions,
       offensive_efficiency, defensive_efficiency, xg_overperformance, target_xg, target_np_xg
FROM (SELECT *, unnest([4, 5, 6, 7, 8]) AS window_size FROM modeling)
