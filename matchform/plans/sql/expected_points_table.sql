WITH sides AS (
    SELECT *, concat(game_id, is_home) AS id FROM ${team_matches}
    WHERE goals IS NOT NULL AND opponent_goals IS NOT NULL AND xg >= 0 AND opponent_xg >= 0),
rates AS (SELECT id, xg AS home_rate, opponent_xg AS away_rate FROM sides)
SELECT league, concat(year(date - INTERVAL 7 MONTH), '/', year(date - INTERVAL 7 MONTH) + 1) AS season, team,
       count(*) AS played,
       sum(CASE WHEN goals > opponent_goals THEN 3 WHEN goals = opponent_goals THEN 1 ELSE 0 END)::BIGINT AS points,
       sum(xg) AS xg_for, sum(opponent_xg) AS xg_against, sum(3 * win_probability + draw_probability) AS expected_points
FROM sides JOIN ${odds_of_rates} USING (id)
GROUP BY league, season, team
