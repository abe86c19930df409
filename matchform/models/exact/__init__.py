"""Regression trees with exact split finding: all thresholds are evaluated at any depth, not just a few quantiles.

Candidate thresholds are the midpoints between adjacent feature values among a node's rows. The split with the largest
reduction in squared error is chosen. Ties are broken by feature name, then by lowest threshold.
"""
