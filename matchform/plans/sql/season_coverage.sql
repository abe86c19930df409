SELECT league, concat(year(date - INTERVAL 7 MONTH), '/', year(date - INTERVAL 7 MONTH) + 1) AS season,
       count(DISTINCT game_id) AS n_matches, count(DISTINCT team) AS n_teams, count(DISTINCT gameweek) AS n_weeks,
       min(date) AS first_date, max(date) AS last_date, season = '2024/2025' AS is_current
FROM ${team_matches}
GROUP BY league, season
