-- Each side with the side at the mirrored position among those that kick off with it.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY league, date ORDER BY team, game_id, is_home DESC) AS place,
           count(*) OVER (PARTITION BY league, date) AS n
    FROM ${team_matches})
SELECT own.* REPLACE (
           other.team AS opponent,
           other.xg AS opponent_xg,
           other.np_xg AS opponent_np_xg,
           other.goals AS opponent_goals,
           other.ppda AS opponent_ppda,
           other.deep_completions AS opponent_deep_completions),
       other.game_id AS paired_game_id, own.opponent_xg AS real_opponent_xg
FROM placed AS own
JOIN placed AS other ON own.league = other.league AND own.date = other.date AND other.place = own.n + 1 - own.place
