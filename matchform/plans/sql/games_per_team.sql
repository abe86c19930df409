SELECT league, team, row_number() OVER (peers ORDER BY team) AS name_order, games,
       min(games) OVER peers AS league_min, max(games) OVER peers AS league_max,
       avg(games) OVER peers AS league_mean, stddev_samp(games) OVER peers AS league_std,
       league_max - league_min > 10 AND abs(games - league_mean) > league_std AS is_unusual
FROM (SELECT league, team, count(*) AS games FROM ${team_matches} GROUP BY league, team)
WINDOW peers AS (PARTITION BY league)
