WITH kept AS ${finite_matches},
offered AS (
    SELECT * EXCLUDE (delivery_id, fetched_at) FROM ${complete_deliveries}
    WHERE date >= '2014-08-01'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, delivery_id DESC) = 1),
changed AS (SELECT * FROM offered EXCEPT SELECT * FROM kept)
SELECT *, if(game_id IN (SELECT game_id FROM kept), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM kept WHERE game_id NOT IN (SELECT game_id FROM changed)
