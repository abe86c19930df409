SELECT fixture_id, is_home, recency, game_id, date, opponent, goals, opponent_goals AS goals_conceded,
       xg, opponent_xg AS xg_conceded
FROM ${fixture_histories}
WHERE recency <= 8
