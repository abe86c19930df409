WITH prepared AS (
    SELECT game_id, is_home, map(list(feature), list((coalesce(value, median) - median) / scale)) AS scaled
    FROM ${modeling_cells} JOIN ${preprocess_statistics} ON feature = column_name
    GROUP BY game_id, is_home)
SELECT game_id, is_home, window_size, split, target_xg, scaled['gameweek'] AS gameweek,
       scaled[concat('rolling_xg_', window_size)] AS rolling_xg,
       scaled[concat('rolling_xg_conceded_', window_size)] AS rolling_xg_conceded,
       scaled[concat('rolling_np_xg_', window_size)] AS rolling_np_xg,
       scaled[concat('rolling_np_xg_conceded_', window_size)] AS rolling_np_xg_conceded,
       scaled[concat('rolling_goals_', window_size)] AS rolling_goals,
       scaled[concat('rolling_goals_conceded_', window_size)] AS rolling_goals_conceded,
       scaled[concat('rolling_ppda_', window_size)] AS rolling_ppda,
       scaled[concat('rolling_ppda_conceded_', window_size)] AS rolling_ppda_conceded,
       scaled[concat('rolling_deep_completions_', window_size)] AS rolling_deep_completions,
       scaled[concat('rolling_deep_completions_conceded_', window_size)] AS rolling_deep_completions_conceded,
       scaled['relative_xg'] AS relative_xg,
       scaled['relative_np_xg'] AS relative_np_xg,
       scaled['relative_goals'] AS relative_goals,
       scaled['relative_ppda'] AS relative_ppda,
       scaled['relative_deep_completions'] AS relative_deep_completions,
       scaled['offensive_efficiency'] AS offensive_efficiency,
       scaled['defensive_efficiency'] AS defensive_efficiency,
       scaled['xg_overperformance'] AS xg_overperformance
FROM prepared JOIN (SELECT *, unnest([4, 5, 6, 7, 8]) AS window_size FROM ${train_test_split}) USING (game_id, is_home)
