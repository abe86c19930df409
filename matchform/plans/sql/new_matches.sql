SELECT * FROM ${complete_deliveries}
WHERE date >= '2024-08-01' AND date < '2025-08-01' AND game_id NOT IN (SELECT game_id FROM stored_matches)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
