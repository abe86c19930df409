WITH rates AS ${form_rates}
SELECT id AS fixture_id, home_goals, away_goals, outcome, probability FROM ${scores_of_rates}
