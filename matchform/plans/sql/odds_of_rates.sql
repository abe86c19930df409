-- The outcome probabilities of each usable row of a relation named rates.
SELECT id,
       sum(probability) FILTER (outcome = 'win') AS win_probability,
       sum(probability) FILTER (outcome = 'draw') AS draw_probability,
       sum(probability) FILTER (outcome = 'lose') AS lose_probability
FROM ${scores_of_rates}
GROUP BY id
