SELECT game_id, is_home, window_size, league, team, date,
       if(is_home, rolling_xg, NULL) AS home_rolling_xg,
       if(is_home, NULL, rolling_xg) AS away_rolling_xg,
       if(is_home, rolling_xg_conceded, NULL) AS home_rolling_xg_conceded,
       if(is_home, NULL, rolling_xg_conceded) AS away_rolling_xg_conceded,
       if(is_home, rolling_np_xg, NULL) AS home_rolling_np_xg,
       if(is_home, NULL, rolling_np_xg) AS away_rolling_np_xg,
       if(is_home, rolling_np_xg_conceded, NULL) AS home_rolling_np_xg_conceded,
       if(is_home, NULL, rolling_np_xg_conceded) AS away_rolling_np_xg_conceded,
       if(is_home, rolling_goals, NULL) AS home_rolling_goals,
       if(is_home, NULL, rolling_goals) AS away_rolling_goals,
       if(is_home, rolling_goals_conceded, NULL) AS home_rolling_goals_conceded,
       if(is_home, NULL, rolling_goals_conceded) AS away_rolling_goals_conceded,
       if(is_home, rolling_ppda, NULL) AS home_rolling_ppda,
       if(is_home, NULL, rolling_ppda) AS away_rolling_ppda,
       if(is_home, rolling_ppda_conceded, NULL) AS home_rolling_ppda_conceded,
       if(is_home, NULL, rolling_ppda_conceded) AS away_rolling_ppda_conceded,
       if(is_home, rolling_deep_completions, NULL) AS home_rolling_deep_completions,
       if(is_home, NULL, rolling_deep_completions) AS away_rolling_deep_completions,
       if(is_home, rolling_deep_completions_conceded, NULL) AS home_rolling_deep_completions_conceded,
       if(is_home, NULL, rolling_deep_completions_conceded) AS away_rolling_deep_completions_conceded
FROM ${build_features}
