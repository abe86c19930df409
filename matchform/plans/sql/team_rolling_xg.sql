SELECT game_id, is_home, league, team, date, xg,
       avg(xg) OVER (played ROWS 3 PRECEDING) AS team_rolling_xg_4,
       avg(xg) OVER (played ROWS 4 PRECEDING) AS team_rolling_xg_5,
       avg(xg) OVER (played ROWS 5 PRECEDING) AS team_rolling_xg_6,
       avg(xg) OVER (played ROWS 6 PRECEDING) AS team_rolling_xg_7,
       avg(xg) OVER (played ROWS 7 PRECEDING) AS team_rolling_xg_8
FROM ${team_matches}
WINDOW played AS (PARTITION BY league, team ORDER BY date, game_id, is_home DESC)
