WITH rebuilt AS (
    WITH matches AS ${ingest_incremental},
    sides AS ${sides_of_matches},
    modeling AS ${features_of_sides}
    SELECT * FROM ${rows_by_window_size}),
cells AS (
    SELECT game_id, is_home, window_size, is_rebuilt,
           list_value(*COLUMNS('^(gameweek|rolling_|relative_|offensive_|defensive_|xg_over|target_)')) AS numbers
    FROM (SELECT *, true AS is_rebuilt FROM rebuilt UNION ALL SELECT *, false FROM ${build_features})),
actions AS (
    SELECT DISTINCT game_id, is_home, if(was.numbers IS NULL, 'inserted', 'updated') AS merge_action
    FROM (SELECT * FROM cells WHERE is_rebuilt) AS now
    LEFT JOIN (SELECT * FROM cells WHERE NOT is_rebuilt) AS was USING (game_id, is_home, window_size)
    WHERE list_bool_or([coalesce(abs(pair[1] - pair[2]) > 1e-9, pair[1] IS DISTINCT FROM pair[2])
                        FOR pair IN list_zip(now.numbers, was.numbers)]))
SELECT * FROM rebuilt JOIN actions USING (game_id, is_home)
