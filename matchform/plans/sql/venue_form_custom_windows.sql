SELECT game_id, is_home, league, team, date,
       avg(xg) OVER (venue ROWS 2 PRECEDING) AS rolling_xg_3,
       avg(opponent_xg) OVER (venue ROWS 2 PRECEDING) AS rolling_xg_conceded_3,
       avg(np_xg) OVER (venue ROWS 2 PRECEDING) AS rolling_np_xg_3,
       avg(opponent_np_xg) OVER (venue ROWS 2 PRECEDING) AS rolling_np_xg_conceded_3,
       avg(goals) OVER (venue ROWS 2 PRECEDING) AS rolling_goals_3,
       avg(opponent_goals) OVER (venue ROWS 2 PRECEDING) AS rolling_goals_conceded_3,
       avg(ppda) OVER (venue ROWS 2 PRECEDING) AS rolling_ppda_3,
       avg(opponent_ppda) OVER (venue ROWS 2 PRECEDING) AS rolling_ppda_conceded_3,
       avg(deep_completions) OVER (venue ROWS 2 PRECEDING) AS rolling_deep_completions_3,
       avg(opponent_deep_completions) OVER (venue ROWS 2 PRECEDING) AS rolling_deep_completions_conceded_3,
       avg(xg) OVER (venue ROWS 18 PRECEDING) AS rolling_xg_19,
       avg(opponent_xg) OVER (venue ROWS 18 PRECEDING) AS rolling_xg_conceded_19,
       avg(np_xg) OVER (venue ROWS 18 PRECEDING) AS rolling_np_xg_19,
       avg(opponent_np_xg) OVER (venue ROWS 18 PRECEDING) AS rolling_np_xg_conceded_19,
       avg(goals) OVER (venue ROWS 18 PRECEDING) AS rolling_goals_19,
       avg(opponent_goals) OVER (venue ROWS 18 PRECEDING) AS rolling_goals_conceded_19,
       avg(ppda) OVER (venue ROWS 18 PRECEDING) AS rolling_ppda_19,
       avg(opponent_ppda) OVER (venue ROWS 18 PRECEDING) AS rolling_ppda_conceded_19,
       avg(deep_completions) OVER (venue ROWS 18 PRECEDING) AS rolling_deep_completions_19,
       avg(opponent_deep_completions) OVER (venue ROWS 18 PRECEDING) AS rolling_deep_completions_conceded_19,
       avg(xg) OVER (venue ROWS 37 PRECEDING) AS rolling_xg_38,
       avg(opponent_xg) OVER (venue ROWS 37 PRECEDING) AS rolling_xg_conceded_38,
       avg(np_xg) OVER (venue ROWS 37 PRECEDING) AS rolling_np_xg_38,
       avg(opponent_np_xg) OVER (venue ROWS 37 PRECEDING) AS rolling_np_xg_conceded_38,
       avg(goals) OVER (venue ROWS 37 PRECEDING) AS rolling_goals_38,
       avg(opponent_goals) OVER (venue ROWS 37 PRECEDING) AS rolling_goals_conceded_38,
       avg(ppda) OVER (venue ROWS 37 PRECEDING) AS rolling_ppda_38,
       avg(opponent_ppda) OVER (venue ROWS 37 PRECEDING) AS rolling_ppda_conceded_38,
       avg(deep_completions) OVER (venue ROWS 37 PRECEDING) AS rolling_deep_completions_38,
       avg(opponent_deep_completions) OVER (venue ROWS 37 PRECEDING) AS rolling_deep_completions_conceded_38
FROM ${team_matches}
WINDOW venue AS (PARTITION BY league, team, is_home ORDER BY date, game_id)
