SELECT game_id, is_home, league, team, date, window_size, rolling_xg
FROM ${build_features}
WHERE rolling_xg > 5
