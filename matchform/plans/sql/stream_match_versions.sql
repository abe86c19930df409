SELECT * FROM ${match_version_history}
