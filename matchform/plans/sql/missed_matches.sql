SELECT game_id, league, date, home_team, away_team,
       count(DISTINCT delivery_id) OVER (PARTITION BY game_id) AS n_deliveries,
       min(fetched_at) OVER (PARTITION BY game_id) AS first_fetched_at,
       league IN (SELECT league FROM stored_matches) AS league_is_stored
FROM ${complete_deliveries}
WHERE date >= '2014-08-01' AND date < '2024-08-01' AND game_id NOT IN (SELECT game_id FROM stored_matches)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
