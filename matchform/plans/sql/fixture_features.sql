WITH features AS ${build_features}
SELECT fixture_id, home.window_size, calendar.gameweek,
       home.* EXCLUDE (game_id, is_home, window_size, league, team, date, opponent, gameweek, target_xg, target_np_xg),
       away.rolling_xg AS away_rolling_xg,
       away.rolling_xg_conceded AS away_rolling_xg_conceded,
       away.rolling_np_xg AS away_rolling_np_xg,
       away.rolling_np_xg_conceded AS away_rolling_np_xg_conceded,
       away.rolling_goals AS away_rolling_goals,
       away.rolling_goals_conceded AS away_rolling_goals_conceded,
       away.rolling_ppda AS away_rolling_ppda,
       away.rolling_ppda_conceded AS away_rolling_ppda_conceded,
       away.rolling_deep_completions AS away_rolling_deep_completions,
       away.rolling_deep_completions_conceded AS away_rolling_deep_completions_conceded
FROM ${asof_team_state}
JOIN ${asof_gameweek} AS calendar USING (fixture_id)
JOIN features AS home ON home.game_id = home_game_id AND home.is_home
JOIN features AS away ON away.game_id = away_game_id AND NOT away.is_home AND away.window_size = home.window_size
