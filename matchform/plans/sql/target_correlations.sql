SELECT column_name, nullif(corr(value, label), 'NaN') AS r, count(value + label) AS n_pairs
FROM ${modeling_cells}
GROUP BY column_name
