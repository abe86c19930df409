WITH matches AS ${finite_matches}
SELECT * FROM ${sides_of_matches}
