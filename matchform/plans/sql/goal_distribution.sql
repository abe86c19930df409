WITH rates AS ${form_rates}
SELECT id AS fixture_id, home_goals AS goals, home_probability, away_probability
FROM ${scores_of_rates}
WHERE home_goals = away_goals
