SELECT fixture_id, league, home_team, away_team, match_date,
       if(home_history = 0, 'no_home_history', 'no_away_history') AS reason
FROM fixtures JOIN ${asof_team_state} USING (fixture_id)
WHERE home_history = 0 OR away_history = 0
