-- The modeling table with the features of the team's previous match at the venue.
SELECT game_id, is_home, league, team, date, opponent, gameweek,
       lag(COLUMNS('^(rolling_|relative_|offensive_|defensive_|xg_over)')) OVER venue,
       target_xg, target_np_xg
FROM ${modeling_table}
WINDOW venue AS (PARTITION BY league, team, is_home ORDER BY date, game_id)
