SELECT * FROM ${complete_deliveries}
WHERE year(date - INTERVAL 7 MONTH) = year(fetched_at - INTERVAL 7 MONTH)
  AND game_id NOT IN (SELECT game_id FROM stored_matches)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, delivery_id) = 1
