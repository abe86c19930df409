-- Each stored match that has a score, with the odds from its home side's earlier home matches.
WITH played AS ${finite_matches},
rates AS (
    SELECT id, avg(home_xg) AS home_rate, 0.8 * home_rate AS away_rate
    FROM (SELECT this.game_id AS id, earlier.home_xg
          FROM played AS this JOIN played AS earlier USING (league, home_team)
          WHERE earlier.date < this.date
          QUALIFY row_number() OVER (PARTITION BY this.game_id ORDER BY earlier.date DESC, earlier.game_id DESC) <= 4)
    GROUP BY id)
SELECT league, date, sign(home_goals - away_goals) AS result, win_probability, draw_probability, lose_probability
FROM played JOIN ${odds_of_rates} ON id = game_id
WHERE result IS NOT NULL
