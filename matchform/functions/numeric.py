"""Numeric helpers that represent missing or invalid values as null."""

from pyspark.sql import DataFrame

from matchform.functions import sql

# Added to the denominator so that a positive value over zero gives the maximum ratio, and 0 over 0 gives 0.
RATIO_EPSILON = 1e-10
RATIO_CEILING = 5.0

# Absolute tolerance within which two numbers are considered equal.
TOLERANCE = 1e-9


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({expr}) < CAST('inf' AS DOUBLE), {expr}, NULL)"


def clip(expr: str, low: float, high: float) -> str:
    """Return SQL that clips a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lower_bound = sql.double(low)
    upper_bound = sql.double(high)
    return f"CASE WHEN {expr} < {lower_bound} THEN {lower_bound} WHEN {expr} > {upper_bound} THEN {upper_bound} ELSE {expr} END"


def strength_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of one side's metric to the other's, clipped between 0 and ``RATIO_CEILING``."""
    return clip(
        f"try_divide({numerator}, {denominator} + {sql.double(RATIO_EPSILON)})",
        0.0,
        RATIO_CEILING,
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    columns = [
        (sql.quoted(name), dtype in ("double", "float")) for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if is_float else name
            for name, is_float in columns
        )
    )


def arrays_differ(current: str, previous: str) -> str:
    """Return a SQL predicate that is true if any element pair differs by more than ``TOLERANCE`` or has exactly one null."""
    differs_lambda = (
        f"(now, was) -> coalesce(abs(now - was) > {TOLERANCE}, NOT (now <=> was))"
    )
    return f"array_contains(zip_with({current}, {previous}, {differs_lambda}), true)"
