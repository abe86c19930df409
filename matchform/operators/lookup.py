"""Skew-tolerant many-to-one joins against lookup tables that grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from matchform.functions import sql
from matchform.operators.hot_keys import KeySample
from matchform.settings import BROADCAST_BYTES, GROUP_CELLS
from matchform.sources.scratch import materialize_with_metrics

WORD_BYTES = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``keys``. ``how`` is left, inner, left_semi or left_anti.

    The lookup table is first materialized and measured, unless ``table_bytes`` is given. It is broadcast if it
    is small enough. Otherwise both sides are shuffled, with hot keys salted across several tasks.
    With no join keys, the lookup table must have at most one row, whose columns are added to every row.
    """
    if not keys:
        scalar_row = lookup_df.selectExpr(sql.struct(lookup_df.columns)).scalar()
        return df.withColumn("_only", scalar_row).select("*", "_only.*").drop("_only")
    if table_bytes is None:
        lookup_df, metrics = materialize_with_metrics(
            lookup_df, n_bytes=total_bytes_expr(lookup_df)
        )
        table_bytes = metrics["n_bytes"]
    if table_bytes <= BROADCAST_BYTES.of(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = KeySample(df, keys).hot_keys()
    if hot_keys is None:
        return df.join(lookup_df.hint("merge"), list(keys), how)
    # The salt is deterministic, so a retried task sends each row to the same partition. Including the
    # partition id spreads out exact duplicate rows.
    salt_expr = f"pmod(hash(spark_partition_id(), {', '.join(map(sql.quoted, df.columns))}), coalesce(_salts, 1))"
    all_salts_expr = "explode(sequence(0, coalesce(_salts, 1) - 1))"
    salted_df = (
        hot_keys.mark(df, "_salts")
        .withColumn("_salt", F.expr(salt_expr))
        .drop("_salts")
    )
    replicated_df = (
        hot_keys.mark(lookup_df, "_salts")
        .withColumn("_salt", F.expr(all_salts_expr))
        .drop("_salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], cells_per_row: int, n_rows: int | None = None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split ``df`` into ``(small_df, large_df)`` by whether each row's group fits in one task's memory.

    ``large_df`` is ``None`` if every group fits. With no keys, the whole table is one group and the unused side
    is ``None``. Pass ``n_rows``, if known, to avoid counting the table.
    """
    max_rows = GROUP_CELLS.of(df.sparkSession) // cells_per_row
    if not keys:
        return (df, None) if (n_rows or df.count()) <= max_rows else (None, df)
    large_keys = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {max_rows}")
        .select(*keys)
    )
    large_keys, metrics = materialize_with_metrics(
        large_keys, n_bytes=total_bytes_expr(large_keys)
    )
    if not metrics["n_bytes"]:
        return df, None
    small_df, large_df = (
        lookup_join(df, large_keys, keys, how, metrics["n_bytes"])
        for how in ("left_anti", "left_semi")
    )
    return small_df, large_df


def total_bytes_expr(df: DataFrame) -> str:
    """Build a SQL aggregate expression that estimates the uncompressed size of ``df`` in bytes."""
    return f"coalesce(sum({' + '.join(_size_expr(sql.quoted(f.name), f.dataType) for f in df.schema)}), 0)"


def _size_expr(expr: str, data_type: DataType, depth: int = 0) -> str:
    match data_type:
        case StringType():
            payload_bytes = f"octet_length({expr})"
        case StructType():
            payload_bytes = " + ".join(
                _size_expr(f"{expr}.{sql.quoted(f.name)}", f.dataType, depth)
                for f in data_type
            )
        case ArrayType():
            item = f"item_{depth}"
            item_bytes = _size_expr(item, data_type.elementType, depth + 1)
            payload_bytes = (
                f"aggregate({expr}, 0L, (total, {item}) -> total + {item_bytes})"
            )
        case _:
            return f"{WORD_BYTES}L"
    return f"({WORD_BYTES}L + coalesce({payload_bytes}, 0))"
