WITH latest AS (SELECT * FROM ${fixture_histories} WHERE recency = 1)
SELECT fixture_id,
       coalesce(home.history, 0) AS home_history, home.game_id AS home_game_id,
       home.date AS home_last_date, home.xg AS home_last_xg,
       coalesce(away.history, 0) AS away_history, away.game_id AS away_game_id,
       away.date AS away_last_date, away.xg AS away_last_xg
FROM fixtures
LEFT JOIN (SELECT * FROM latest WHERE is_home) AS home USING (fixture_id)
LEFT JOIN (SELECT * FROM latest WHERE NOT is_home) AS away USING (fixture_id)
