-- The deliveries that say which match they are.
SELECT game_id, league, date, home_team, away_team, home_goals, away_goals, home_xg, away_xg,
       home_np_xg, away_np_xg, home_ppda, away_ppda, home_deep_completions, away_deep_completions,
       delivery_id, fetched_at
FROM ${finite_feed}
WHERE game_id IS NOT NULL AND league IS NOT NULL AND date IS NOT NULL
  AND home_team IS NOT NULL AND away_team IS NOT NULL
