SELECT * FROM ${finite_matches}
