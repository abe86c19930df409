-- Each match as it was first delivered.
SELECT * FROM ${complete_deliveries}
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, delivery_id) = 1
