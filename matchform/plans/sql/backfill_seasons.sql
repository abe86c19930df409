SELECT * EXCLUDE (delivery_id, fetched_at),
       concat(year(date - INTERVAL 7 MONTH), '/', year(date - INTERVAL 7 MONTH) + 1) AS season
FROM ${complete_deliveries}
WHERE date >= '2014-08-01' AND date < '2024-08-01'
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
