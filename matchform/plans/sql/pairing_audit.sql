SELECT league, concat(year(date - INTERVAL 7 MONTH), '/', year(date - INTERVAL 7 MONTH) + 1) AS season,
       count(*) AS n_sides, count(*) FILTER (paired_game_id != game_id) AS n_mispaired,
       n_mispaired / n_sides AS mispaired_share, avg(abs(opponent_xg - real_opponent_xg)) AS mean_xg_error
FROM ${mirrored_sides}
GROUP BY league, season
