WITH cells AS (SELECT * FROM ${modeling_cells} WHERE contains(column_name, 'xg'))
SELECT a.column_name AS column_a, b.column_name AS column_b, nullif(corr(a.value, b.value), 'NaN') AS r,
       count(a.value + b.value) AS n_pairs
FROM cells AS a JOIN cells AS b USING (game_id, is_home)
GROUP BY column_a, column_b
