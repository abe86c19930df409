WITH counted AS (
    SELECT column_name,
           column_name NOT IN ('fetched_at', 'league', 'date', 'home_team', 'away_team', 'remarks') AS is_numeric,
           count(*) FILTER (is_present) AS n_present, count(*) AS n_rows,
           NOT is_numeric OR 2 * n_present >= n_rows AS kept
    FROM (UNPIVOT (SELECT COLUMNS(*) IS NOT NULL FROM ${finite_feed}) ON COLUMNS(*) INTO NAME column_name VALUE is_present)
    GROUP BY column_name)
SELECT *, CASE WHEN kept THEN row_number() OVER (PARTITION BY kept ORDER BY NOT is_numeric, list_position([
           'delivery_id', 'fetched_at', 'game_id', 'league', 'date', 'home_team', 'away_team', 'home_goals',
           'away_goals', 'home_xg', 'away_xg', 'home_np_xg', 'away_np_xg', 'home_ppda', 'away_ppda',
           'home_deep_completions', 'away_deep_completions', 'home_shots', 'away_shots', 'attendance',
           'home_possession', 'remarks'], column_name)) END::INT AS new_position
FROM counted
