WITH modeling AS ${modeling_table}
SELECT game_id, home.league, home.date, home.team AS home_team, away.team AS away_team,
       home.rolling_xg_4 AS home_rolling_xg_4, away.rolling_xg_4 AS away_rolling_xg_4,
       home.rolling_xg_4 * away.rolling_xg_4 AS home_away_xg_interaction,
       home.rolling_xg_4 - away.rolling_xg_4 AS xg_dominance
FROM modeling AS home JOIN modeling AS away USING (game_id)
WHERE home.is_home AND NOT away.is_home
