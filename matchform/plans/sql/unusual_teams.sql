SELECT league, team, count(*) AS games, avg(games) OVER () AS mean_games, stddev_samp(games) OVER () AS std_games
FROM ${team_matches}
GROUP BY league, team
QUALIFY max(games) OVER () - min(games) OVER () > 10 AND abs(games - mean_games) > std_games
