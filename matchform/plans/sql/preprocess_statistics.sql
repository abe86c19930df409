WITH cells AS (
    SELECT column_name AS feature, value, split = 'train' AS is_train
    FROM ${modeling_cells} LEFT JOIN ${train_test_split} USING (game_id, is_home)
    WHERE NOT starts_with(column_name, 'target_')),
features AS (
    SELECT feature, count(value) / count(*) AS present_share,
           present_share >= 0.5 AND count(value) FILTER (is_train) > 0 AS kept,
           count(*) FILTER (is_train AND value IS NULL) AS n_filled,
           if(kept, quantile_cont(value, 0.5) FILTER (is_train), NULL) AS median
    FROM cells GROUP BY feature),
spreads AS (
    SELECT feature, quantile_cont(coalesce(value, median), 0.25) AS q1,
           quantile_cont(coalesce(value, median), 0.75) AS q3, if(q3 = q1, 1, q3 - q1) AS scale
    FROM cells JOIN features USING (feature)
    WHERE is_train AND kept
    GROUP BY feature)
SELECT * FROM features LEFT JOIN spreads USING (feature)
