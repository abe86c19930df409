-- The modeling table of a relation named sides.
SELECT game_id, is_home, league, team, date, opponent, gameweek,
       avg(xg) OVER (venue ROWS 3 PRECEDING) AS rolling_xg_4,
       avg(opponent_xg) OVER (venue ROWS 3 PRECEDING) AS rolling_xg_conceded_4,
       avg(np_xg) OVER (venue ROWS 3 PRECEDING) AS rolling_np_xg_4,
       avg(opponent_np_xg) OVER (venue ROWS 3 PRECEDING) AS rolling_np_xg_conceded_4,
       avg(goals) OVER (venue ROWS 3 PRECEDING) AS rolling_goals_4,
       avg(opponent_goals) OVER (venue ROWS 3 PRECEDING) AS rolling_goals_conceded_4,
       avg(ppda) OVER (venue ROWS 3 PRECEDING) AS rolling_ppda_4,
       avg(opponent_ppda) OVER (venue ROWS 3 PRECEDING) AS rolling_ppda_conceded_4,
       avg(deep_completions) OVER (venue ROWS 3 PRECEDING) AS rolling_deep_completions_4,
       avg(opponent_deep_completions) OVER (venue ROWS 3 PRECEDING) AS rolling_deep_completions_conceded_4,
       avg(xg) OVER (venue ROWS 4 PRECEDING) AS rolling_xg_5,
       avg(opponent_xg) OVER (venue ROWS 4 PRECEDING) AS rolling_xg_conceded_5,
       avg(np_xg) OVER (venue ROWS 4 PRECEDING) AS rolling_np_xg_5,
       avg(opponent_np_xg) OVER (venue ROWS 4 PRECEDING) AS rolling_np_xg_conceded_5,
       avg(goals) OVER (venue ROWS 4 PRECEDING) AS rolling_goals_5,
       avg(opponent_goals) OVER (venue ROWS 4 PRECEDING) AS rolling_goals_conceded_5,
       avg(ppda) OVER (venue ROWS 4 PRECEDING) AS rolling_ppda_5,
       avg(opponent_ppda) OVER (venue ROWS 4 PRECEDING) AS rolling_ppda_conceded_5,
       avg(deep_completions) OVER (venue ROWS 4 PRECEDING) AS rolling_deep_completions_5,
       avg(opponent_deep_completions) OVER (venue ROWS 4 PRECEDING) AS rolling_deep_completions_conceded_5,
       avg(xg) OVER (venue ROWS 5 PRECEDING) AS rolling_xg_6,
       avg(opponent_xg) OVER (venue ROWS 5 PRECEDING) AS rolling_xg_conceded_6,
       avg(np_xg) OVER (venue ROWS 5 PRECEDING) AS rolling_np_xg_6,
       avg(opponent_np_xg) OVER (venue ROWS 5 PRECEDING) AS rolling_np_xg_conceded_6,
       avg(goals) OVER (venue ROWS 5 PRECEDING) AS rolling_goals_6,
       avg(opponent_goals) OVER (venue ROWS 5 PRECEDING) AS rolling_goals_conceded_6,
       avg(ppda) OVER (venue ROWS 5 PRECEDING) AS rolling_ppda_6,
       avg(opponent_ppda) OVER (venue ROWS 5 PRECEDING) AS rolling_ppda_conceded_6,
       avg(deep_completions) OVER (venue ROWS 5 PRECEDING) AS rolling_deep_completions_6,
       avg(opponent_deep_completions) OVER (venue ROWS 5 PRECEDING) AS rolling_deep_completions_conceded_6,
       avg(xg) OVER (venue ROWS 6 PRECEDING) AS rolling_xg_7,
       avg(opponent_xg) OVER (venue ROWS 6 PRECEDING) AS rolling_xg_conceded_7,
       avg(np_xg) OVER (venue ROWS 6 PRECEDING) AS rolling_np_xg_7,
       avg(opponent_np_xg) OVER (venue ROWS 6 PRECEDING) AS rolling_np_xg_conceded_7,
       avg(goals) OVER (venue ROWS 6 PRECEDING) AS rolling_goals_7,
       avg(opponent_goals) OVER (venue ROWS 6 PRECEDING) AS rolling_goals_conceded_7,
       avg(ppda) OVER (venue ROWS 6 PRECEDING) AS rolling_ppda_7,
       avg(opponent_ppda) OVER (venue ROWS 6 PRECEDING) AS rolling_ppda_conceded_7,
       avg(deep_completions) OVER (venue ROWS 6 PRECEDING) AS rolling_deep_completions_7,
       avg(opponent_deep_completions) OVER (venue ROWS 6 PRECEDING) AS rolling_deep_completions_conceded_7,
       avg(xg) OVER (venue ROWS 7 PRECEDING) AS rolling_xg_8,
       avg(opponent_xg) OVER (venue ROWS 7 PRECEDING) AS rolling_xg_conceded_8,
       avg(np_xg) OVER (venue ROWS 7 PRECEDING) AS rolling_np_xg_8,
       avg(opponent_np_xg) OVER (venue ROWS 7 PRECEDING) AS rolling_np_xg_conceded_8,
       avg(goals) OVER (venue ROWS 7 PRECEDING) AS rolling_goals_8,
       avg(opponent_goals) OVER (venue ROWS 7 PRECEDING) AS rolling_goals_conceded_8,
       avg(ppda) OVER (venue ROWS 7 PRECEDING) AS rolling_ppda_8,
       avg(opponent_ppda) OVER (venue ROWS 7 PRECEDING) AS rolling_ppda_conceded_8,
       avg(deep_completions) OVER (venue ROWS 7 PRECEDING) AS rolling_deep_completions_8,
       avg(opponent_deep_completions) OVER (venue ROWS 7 PRECEDING) AS rolling_deep_completions_conceded_8,
       CASE WHEN xg IS NOT NULL AND opponent_xg + 1e-10 != 0
            THEN least(greatest(xg / (opponent_xg + 1e-10), 0), 5) END AS relative_xg,
       CASE WHEN np_xg IS NOT NULL AND opponent_np_xg + 1e-10 != 0
            THEN least(greatest(np_xg / (opponent_np_xg + 1e-10), 0), 5) END AS relative_np_xg,
       CASE WHEN goals IS NOT NULL AND opponent_goals + 1e-10 != 0
            THEN least(greatest(goals / (opponent_goals + 1e-10), 0), 5) END AS relative_goals,
       CASE WHEN ppda IS NOT NULL AND opponent_ppda + 1e-10 != 0
            THEN least(greatest(ppda / (opponent_ppda + 1e-10), 0), 5) END AS relative_ppda,
       CASE WHEN deep_completions IS NOT NULL AND opponent_deep_completions + 1e-10 != 0
            THEN least(greatest(deep_completions / (opponent_deep_completions + 1e-10), 0), 5) END AS relative_deep_completions,
       avg(goals) OVER last_four / nullif(avg(xg) OVER last_four, 0) AS offensive_efficiency,
       avg(opponent_goals) OVER last_four / nullif(avg(opponent_xg) OVER last_four, 0) AS defensive_efficiency,
       avg(goals) OVER last_four - avg(xg) OVER last_four AS xg_overperformance,
       xg AS target_xg,
       np_xg AS target_np_xg
FROM sides
WINDOW venue AS (PARTITION BY league, team, is_home ORDER BY date, game_id),
       last_four AS (PARTITION BY league, team ORDER BY date, game_id, is_home DESC ROWS 3 PRECEDING)
