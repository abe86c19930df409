-- The numeric cells of the modeling table, one per row, beside their row's label.
SELECT *
FROM (SELECT * EXCLUDE (team, date, opponent) REPLACE (gameweek::DOUBLE AS gameweek), target_xg AS label FROM ${modeling_table})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (game_id, is_home, league, label))))
