SELECT game_id, is_home, league, team, date, opponent,
       CASE WHEN opponent_xg IS NOT NULL AND xg + 1e-10 != 0
            THEN least(greatest(opponent_xg / (xg + 1e-10), 0), 5) END AS opponent_relative_xg,
       CASE WHEN opponent_np_xg IS NOT NULL AND np_xg + 1e-10 != 0
            THEN least(greatest(opponent_np_xg / (np_xg + 1e-10), 0), 5) END AS opponent_relative_np_xg,
       CASE WHEN opponent_goals IS NOT NULL AND goals + 1e-10 != 0
            THEN least(greatest(opponent_goals / (goals + 1e-10), 0), 5) END AS opponent_relative_goals,
       CASE WHEN opponent_ppda IS NOT NULL AND ppda + 1e-10 != 0
            THEN least(greatest(opponent_ppda / (ppda + 1e-10), 0), 5) END AS opponent_relative_ppda,
       CASE WHEN opponent_deep_completions IS NOT NULL AND deep_completions + 1e-10 != 0
            THEN least(greatest(opponent_deep_completions / (deep_completions + 1e-10), 0), 5) END AS opponent_relative_deep_completions,
       avg(opponent_relative_xg) OVER last_five AS opponent_relative_xg_rolling_5,
       avg(opponent_relative_np_xg) OVER last_five AS opponent_relative_np_xg_rolling_5,
       avg(opponent_relative_goals) OVER last_five AS opponent_relative_goals_rolling_5,
       avg(opponent_relative_ppda) OVER last_five AS opponent_relative_ppda_rolling_5,
       avg(opponent_relative_deep_completions) OVER last_five AS opponent_relative_deep_completions_rolling_5
FROM ${team_matches}
WINDOW last_five AS (PARTITION BY league, team ORDER BY date, game_id, is_home DESC ROWS 4 PRECEDING)
