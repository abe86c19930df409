WITH matches AS ${first_deliveries},
sides AS ${sides_of_matches}
SELECT league, team, is_home, count(*) OVER venue AS n_matches, game_id AS last_game_id, date AS last_date,
       COLUMNS('^rolling_')
FROM ${features_of_sides}
WINDOW venue AS (PARTITION BY league, team, is_home)
QUALIFY row_number() OVER (venue ORDER BY date DESC, game_id DESC) = 1
