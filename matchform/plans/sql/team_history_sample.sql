SELECT game_id, is_home, league, team, date,
       row_number() OVER (PARTITION BY league, team ORDER BY date, game_id, is_home DESC)::INT AS match_no,
       xg, opponent_xg,
       avg(xg) OVER (venue ROWS 3 PRECEDING) AS rolling_xg_4,
       avg(opponent_xg) OVER (venue ROWS 3 PRECEDING) AS rolling_xg_conceded_4
FROM ${team_matches}
WHERE date < '2014-12-01'
WINDOW venue AS (PARTITION BY league, team, is_home ORDER BY date, game_id)
QUALIFY match_no <= 10
