SELECT league, concat(year(date - INTERVAL 7 MONTH), '/', year(date - INTERVAL 7 MONTH) + 1) AS season,
       count(*) AS n_matches, avg(win_probability) AS mean_win_probability, avg((result = 1)::INT) AS home_win_share,
       avg((win_probability - (result = 1)::INT) ** 2
           + (draw_probability - (result = 0)::INT) ** 2
           + (lose_probability - (result = -1)::INT) ** 2) AS brier_score
FROM ${replayed_matches}
GROUP BY league, season
