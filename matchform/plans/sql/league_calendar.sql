SELECT league, gameweek, date_trunc('week', min(date))::DATE AS week_start, count(*) AS n_matches,
       min(date) AS first_date, max(date) AS last_date
FROM ${team_matches}
WHERE is_home
GROUP BY league, gameweek
