"""Deduplication and top-N per key. Both operators reduce rows map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool = True
) -> DataFrame:
    """Keep the last (or first) row per key according to ``order``. All columns come from that same row."""
    value_cols = [name for name in df.columns if name not in keys]
    agg_expr = f"{'max_by' if last else 'min_by'}({sql.struct(value_cols)}, struct({', '.join(order)})) AS _row"
    select_exprs = [
        sql.quoted(name) if name in keys else f"_row.{sql.quoted(name)}"
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(F.expr(agg_expr)).selectExpr(*select_exprs)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_col: str,
    last: bool = False,
) -> DataFrame:
    """Return the first (or last) ``n`` rows per key, with ``rank_col`` numbering them from 1 starting at that end.

    Spark applies the row-number limit within each task before the shuffle, so a hot key shuffles at most ``n``
    rows per task.
    """
    window = sql.window(
        keys, [f"{sort_expr} DESC" for sort_expr in order] if last else order
    )
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {n}"
    )
