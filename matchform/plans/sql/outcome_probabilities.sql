WITH rates AS ${form_rates}
SELECT fixture_id, home_rate, away_rate, win_probability, draw_probability, lose_probability
FROM fixtures LEFT JOIN rates ON fixture_id = rates.id LEFT JOIN ${odds_of_rates} USING (id)
