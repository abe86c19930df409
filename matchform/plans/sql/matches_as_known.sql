SELECT * EXCLUDE (delivery_id, fetched_at) FROM ${complete_deliveries}
WHERE fetched_at <= DATE '2024-11-02'
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
