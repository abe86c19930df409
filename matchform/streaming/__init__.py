"""Structured Streaming jobs that incrementally update the output tables.

Each job keeps its state in Spark's state store, keyed by match, team or week, so a micro-batch only touches
the state for its own keys. Matches can arrive months late and corrections later still, so no job uses a
watermark or drops late data. The resulting tables do not depend on micro-batch boundaries, batch order or
restarts.
"""
