SELECT DISTINCT delivery_id, fetched_at, game_id, league, date, home_team, away_team,
       concat_ws(',',
           if(game_id IS NULL, 'game_id', NULL),
           if(league IS NULL, 'league', NULL),
           if(date IS NULL, 'date', NULL),
           if(home_team IS NULL, 'home_team', NULL),
           if(away_team IS NULL, 'away_team', NULL)) AS missing_fields
FROM match_feed
WHERE missing_fields != ''
