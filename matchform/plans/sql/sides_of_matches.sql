-- Both sides of each row of a relation named matches.
WITH weekly AS (
    SELECT *, dense_rank() OVER (PARTITION BY league ORDER BY date_trunc('week', date)) AS gameweek FROM matches)
SELECT game_id, true AS is_home, league, home_team AS team, date, away_team AS opponent, gameweek,
       home_xg AS xg, home_np_xg AS np_xg, home_goals AS goals, home_ppda AS ppda,
       home_deep_completions AS deep_completions, away_xg AS opponent_xg, away_np_xg AS opponent_np_xg,
       away_goals AS opponent_goals, away_ppda AS opponent_ppda,
       away_deep_completions AS opponent_deep_completions
FROM weekly
UNION ALL
SELECT game_id, false AS is_home, league, away_team AS team, date, home_team AS opponent, gameweek,
       away_xg AS xg, away_np_xg AS np_xg, away_goals AS goals, away_ppda AS ppda,
       away_deep_completions AS deep_completions, home_xg AS opponent_xg, home_np_xg AS opponent_np_xg,
       home_goals AS opponent_goals, home_ppda AS opponent_ppda,
       home_deep_completions AS opponent_deep_completions
FROM weekly
