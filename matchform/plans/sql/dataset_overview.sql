SELECT sum(games)::BIGINT AS n_rows, 67 AS n_columns, count(*) AS n_teams, min(earliest) AS first_date,
       max(latest) AS last_date, min(games) AS min_games, max(games) AS max_games
FROM (SELECT count(*) AS games, min(date) AS earliest, max(date) AS latest FROM ${team_matches} GROUP BY league, team)
