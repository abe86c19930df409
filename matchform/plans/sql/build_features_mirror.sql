WITH sides AS ${mirrored_sides},
modeling AS ${features_of_sides}
SELECT * FROM ${rows_by_window_size}
