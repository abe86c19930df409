SELECT league, date_trunc('week', date)::DATE AS week_start,
       row_number() OVER (PARTITION BY league ORDER BY week_start) AS gameweek, count(*) AS n_matches,
       (coalesce(sum(home_goals), 0) + coalesce(sum(away_goals), 0))::BIGINT AS total_goals,
       list_avg(list(home_xg) || list(away_xg)) AS mean_xg
FROM (SELECT * FROM ${complete_deliveries}
      QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, delivery_id DESC) = 1)
GROUP BY league, week_start
