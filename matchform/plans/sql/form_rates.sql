-- Each fixture's goal rates from its home side's last four home matches.
SELECT fixture_id AS id, avg(xg) AS home_rate, 0.8 * home_rate AS away_rate
FROM ${fixture_histories}
WHERE is_home AND recency <= 4
GROUP BY fixture_id
