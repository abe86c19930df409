"""Spark SQL expression builders.

They take and return SQL strings. The tables here have dozens of generated columns, and one ``selectExpr``
plans them several times faster than the same expressions assembled from ``Column`` objects.
"""
