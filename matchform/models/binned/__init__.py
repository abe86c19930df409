"""Histogram-based random forest and gradient boosting for large tables, configured by ``TreeSettings``.

Both follow MLlib's rules for splits, leaves and boosting steps, and train on every row. Unlike MLlib, they store one
byte per feature value and use histogram subtraction: only the smaller child of a split is aggregated, and its
sibling's sums are derived from the parent's.
"""
