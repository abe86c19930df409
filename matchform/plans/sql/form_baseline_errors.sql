WITH forecasts AS (
    SELECT is_home, xg, [
        avg(xg) OVER (venue ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
        avg(xg) OVER (venue ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        avg(xg) OVER (venue ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
        avg(xg) OVER (venue ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        avg(xg) OVER (venue ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)] AS by_window
    FROM ${team_matches}
    WINDOW venue AS (PARTITION BY league, team, is_home ORDER BY date, game_id))
SELECT window_size, is_home, count(*) AS n_rows, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM (SELECT is_home, unnest([4, 5, 6, 7, 8]) AS window_size, xg - unnest(by_window) AS miss FROM forecasts)
WHERE miss IS NOT NULL
GROUP BY window_size, is_home
