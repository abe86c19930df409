SELECT * FROM ${finite_matches}
UNION ALL BY NAME
SELECT * FROM ${finite_feed} AS feed
WHERE date >= '2024-08-01' AND date < '2025-08-01'
  AND NOT EXISTS (SELECT 1 FROM stored_matches WHERE stored_matches.game_id = feed.game_id)
