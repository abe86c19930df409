WITH views AS (
    SELECT * FROM ${complete_deliveries}
    QUALIFY row_number() OVER (PARTITION BY game_id, fetched_at ORDER BY delivery_id DESC) = 1
), spelt AS (
    SELECT *, list_value(UNPACK(COLUMNS(* EXCLUDE (delivery_id, fetched_at))::VARCHAR)) AS cells FROM views
), compared AS (
    SELECT *, lag(cells) OVER polls AS was, row_number() OVER polls AS poll_no,
           count(*) OVER (PARTITION BY game_id) AS n_views
    FROM spelt WINDOW polls AS (PARTITION BY game_id ORDER BY fetched_at)
)
SELECT * EXCLUDE (delivery_id, fetched_at, cells, was, poll_no, n_views),
       (row_number() OVER versions)::INT AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to,
       coalesce(lead(poll_no) OVER versions, n_views + 1) - poll_no AS n_polls,
       len([i FOR i IN range(1, 16) IF poll_no > 1 AND cells[i] IS DISTINCT FROM was[i]])::INT AS n_changed
FROM compared WHERE cells IS DISTINCT FROM was
WINDOW versions AS (PARTITION BY game_id ORDER BY fetched_at)
