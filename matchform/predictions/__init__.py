"""Expected goals and odds for fixtures, using only data available before each match."""
