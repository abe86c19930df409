WITH sides AS ${team_matches}
SELECT * FROM ${features_of_sides}
