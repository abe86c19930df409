WITH offered AS (
    SELECT * FROM ${complete_deliveries}
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, delivery_id DESC) = 1),
cells AS (
    SELECT game_id, kept.league, fetched_at, unnest([
        ('home_goals', kept.home_goals::DOUBLE, offered.home_goals::DOUBLE),
        ('away_goals', kept.away_goals::DOUBLE, offered.away_goals::DOUBLE),
        ('home_xg', kept.home_xg::DOUBLE, offered.home_xg::DOUBLE),
        ('away_xg', kept.away_xg::DOUBLE, offered.away_xg::DOUBLE),
        ('home_np_xg', kept.home_np_xg::DOUBLE, offered.home_np_xg::DOUBLE),
        ('away_np_xg', kept.away_np_xg::DOUBLE, offered.away_np_xg::DOUBLE),
        ('home_ppda', kept.home_ppda::DOUBLE, offered.home_ppda::DOUBLE),
        ('away_ppda', kept.away_ppda::DOUBLE, offered.away_ppda::DOUBLE),
        ('home_deep_completions', kept.home_deep_completions::DOUBLE, offered.home_deep_completions::DOUBLE),
        ('away_deep_completions', kept.away_deep_completions::DOUBLE, offered.away_deep_completions::DOUBLE)]) AS cell
    FROM ${finite_matches} AS kept JOIN offered USING (game_id))
SELECT game_id, cell[1] AS column_name, league, cell[2] AS stored_value, cell[3] AS feed_value, fetched_at
FROM cells
WHERE cell[2] IS DISTINCT FROM cell[3]
