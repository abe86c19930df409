-- The feed with NaN and infinities as nulls.
SELECT * REPLACE (
    CASE WHEN isfinite(home_xg) THEN home_xg END AS home_xg,
    CASE WHEN isfinite(away_xg) THEN away_xg END AS away_xg,
    CASE WHEN isfinite(home_np_xg) THEN home_np_xg END AS home_np_xg,
    CASE WHEN isfinite(away_np_xg) THEN away_np_xg END AS away_np_xg,
    CASE WHEN isfinite(home_ppda) THEN home_ppda END AS home_ppda,
    CASE WHEN isfinite(away_ppda) THEN away_ppda END AS away_ppda,
    CASE WHEN isfinite(home_possession) THEN home_possession END AS home_possession)
FROM match_feed
