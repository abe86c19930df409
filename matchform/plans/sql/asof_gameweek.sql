SELECT fixture_id, coalesce(gameweek, 1) AS gameweek, date AS last_match_date
FROM fixtures
ASOF LEFT JOIN (SELECT DISTINCT league, date, gameweek FROM ${team_matches}) AS played
    ON fixtures.league = played.league AND match_date > date
