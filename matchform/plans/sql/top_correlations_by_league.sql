SELECT league, column_name,
       row_number() OVER (PARTITION BY league ORDER BY round(r, 12) DESC, column_name)::INT AS r_rank, r, n_pairs
FROM (SELECT league, column_name, corr(value, label) AS r, count(value + label) AS n_pairs
      FROM ${modeling_cells} GROUP BY league, column_name)
WHERE isfinite(r)
QUALIFY r_rank <= 10
