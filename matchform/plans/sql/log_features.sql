SELECT game_id, is_home, league, team, date,
       ln(1 + CASE WHEN COLUMNS('.*xg.*') > -1 THEN COLUMNS('.*xg.*') END) AS "\0_log"
FROM ${modeling_table}
