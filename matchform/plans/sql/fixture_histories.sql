-- Each fixture with every earlier match of its home side at home and of its away side away.
SELECT fixture_id, played.*,
       row_number() OVER (PARTITION BY fixture_id, is_home ORDER BY date DESC, game_id DESC)::INT AS recency,
       count(*) OVER (PARTITION BY fixture_id, is_home) AS history
FROM (SELECT *, unnest([true, false]) AS is_home, unnest([home_team, away_team]) AS team FROM fixtures)
JOIN ${team_matches} AS played USING (league, team, is_home)
WHERE date < match_date
