SELECT league, team, max(date) AS last_date, count(*) AS n_matches,
       avg(goals) / nullif(avg(xg), 0) AS offensive_efficiency,
       avg(opponent_goals) / nullif(avg(opponent_xg), 0) AS defensive_efficiency,
       avg(goals) - avg(xg) AS xg_overperformance,
       row_number() OVER (PARTITION BY league ORDER BY round(xg_overperformance, 9) DESC NULLS LAST, team) AS form_rank
FROM (SELECT * FROM ${team_matches}
      QUALIFY row_number() OVER (PARTITION BY league, team ORDER BY date DESC, game_id DESC, is_home) <= 4)
GROUP BY league, team
