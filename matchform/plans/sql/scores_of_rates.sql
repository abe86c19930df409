-- Every score up to 9-9 for each usable row of a relation named rates, which has id, home_rate and away_rate.
SELECT id, home_goals::INT AS home_goals, away_goals::INT AS away_goals,
       ['lose', 'draw', 'win'][sign(home_goals - away_goals) + 2] AS outcome,
       exp(-home_rate) * pow(home_rate, home_goals) / gamma(home_goals + 1) AS home_probability,
       exp(-away_rate) * pow(away_rate, away_goals) / gamma(away_goals + 1) AS away_probability,
       home_probability * away_probability AS probability
FROM (SELECT *, unnest(range(10)) AS away_goals FROM (SELECT *, unnest(range(10)) AS home_goals FROM rates))
WHERE home_rate >= 0
