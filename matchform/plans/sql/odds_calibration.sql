SELECT outcome, least(floor(10 * probability), 9)::INT AS band, count(*) AS n_forecasts,
       avg(probability) AS mean_probability, avg(happened::INT) AS observed_share
FROM (SELECT unnest(['win', 'draw', 'lose']) AS outcome,
             unnest([win_probability, draw_probability, lose_probability]) AS probability,
             unnest([1, 0, -1]) = result AS happened
      FROM ${replayed_matches})
GROUP BY outcome, band
