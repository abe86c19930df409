SELECT date_trunc('week', fetched_at)::DATE AS week_start, count(*) AS n_deliveries,
       count(*) FILTER (game_id IS NULL OR league IS NULL OR date IS NULL OR home_team IS NULL OR away_team IS NULL)
           AS n_rejected,
       count(*) FILTER (home_xg + away_xg + home_np_xg + away_np_xg + home_ppda + away_ppda + home_goals + away_goals
                        + home_deep_completions + away_deep_completions IS NULL) AS n_missing_metrics,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT * FROM ${finite_feed})
GROUP BY week_start
