SELECT game_id, is_home, team, xg AS target_xg,
       if(('0x' || md5(concat('42|', game_id, '|', team))[:8])::BIGINT % 100 < 20, 'test', 'train') AS split,
       if(split = 'train', 1 + ('0x' || md5(concat('43|', game_id, '|', team))[:8])::BIGINT % 5, NULL)::INT AS fold
FROM ${team_matches}
WHERE xg IS NOT NULL
