WITH modeling AS ${modeling_table}
SELECT * FROM ${rows_by_window_size}
