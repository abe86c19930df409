WITH modeling AS ${lagged_table}
SELECT * FROM ${rows_by_window_size}
