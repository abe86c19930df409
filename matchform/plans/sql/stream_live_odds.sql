WITH rates AS (
    SELECT fixture_id AS id, count(*) AS n_matches, avg(home_xg) AS home_rate, 0.8 * home_rate AS away_rate
    FROM (SELECT fixture_id, home_xg
          FROM fixtures JOIN ${first_deliveries} USING (league, home_team)
          WHERE fetched_at <= requested_at AND date < match_date
          QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY date DESC, game_id DESC) <= 4)
    GROUP BY fixture_id)
SELECT fixture_id, coalesce(n_matches, 0) AS n_matches, home_rate, win_probability, draw_probability, lose_probability
FROM fixtures LEFT JOIN rates ON fixture_id = rates.id LEFT JOIN ${odds_of_rates} USING (id)
