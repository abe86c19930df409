-- Streamed matches keep everything that their first delivery had. Those stored earlier have none of the extras.
SELECT * FROM ${finite_matches}
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (delivery_id, fetched_at), delivery_id FROM ${finite_feed}
WHERE delivery_id IN (SELECT delivery_id FROM ${stream_ingest})
