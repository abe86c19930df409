-- The checked ratios of the modeling table, one per row.
SELECT game_id, is_home, league, team, date, metric, value
FROM ${modeling_table}
UNPIVOT INCLUDE NULLS (value FOR metric IN (relative_xg, relative_goals, offensive_efficiency, defensive_efficiency))
