-- A match is stored by the first year's batch that has it, and such a batch adds the extras that it has values in.
WITH added AS (
    SELECT *, year(fetched_at)::INT AS batch_year FROM ${finite_feed}
    WHERE game_id IS NOT NULL AND league IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
      AND year(date - INTERVAL 7 MONTH) = year(fetched_at - INTERVAL 7 MONTH)
      AND game_id NOT IN (SELECT game_id FROM stored_matches)
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_year, fetched_at DESC, delivery_id DESC) = 1
), widths AS (
    SELECT years.batch_year, (sign(count(home_shots)) + sign(count(away_shots)) + sign(count(attendance))
           + sign(count(home_possession)) + sign(count(remarks)))::INT AS n_extra_columns
    FROM (SELECT DISTINCT batch_year FROM added) AS years JOIN match_feed ON year(fetched_at) <= years.batch_year
    WHERE year(fetched_at) IN (SELECT batch_year FROM added)
    GROUP BY years.batch_year
), everything AS (
    SELECT * FROM ${finite_matches}
    UNION ALL BY NAME SELECT * EXCLUDE (delivery_id, fetched_at) FROM added
)
SELECT everything.*, coalesce(n_extra_columns, 0) AS n_extra_columns FROM everything LEFT JOIN widths USING (batch_year)
