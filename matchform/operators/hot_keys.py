"""Detect hot (skewed) keys that have too many rows for a single task.

The sample only affects how work is partitioned. Every operator that uses it returns the same result
regardless of which keys are flagged or where the split boundaries fall.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matchform.functions import sql
from matchform.settings import SLICE_ROWS

NUM_SPLITS_COL = "_pieces"

# Together these cap the sample, and anything broadcast from it, at about half a million narrow rows.
MAX_SPLITS = 32_768
SAMPLES_PER_SPLIT = 16

# Keys larger than this fraction of one core's rows do not balance out under hash partitioning.
HEAVY_KEY_FRACTION = 1 / 16


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _order_fields(order_by: Sequence[str]) -> dict[str, str]:
    return {f"order_{index}": expr for index, expr in enumerate(order_by)}


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the key columns, each with its split count and split boundaries."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    table: DataFrame
    most_pieces: int

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the split count for the row's key, or null if the key is not hot."""
        return self._join(
            df, self.table.selectExpr("_hash", f"{NUM_SPLITS_COL} AS {output_col}")
        )

    def cut(self, df: DataFrame, split_col: str) -> DataFrame:
        """Add ``NUM_SPLITS_COL`` and ``split_col``, a 0-based split index, non-decreasing in each key's sort order."""
        sort_key = sql.struct(_order_fields(self.order))
        df = self._join(df, self.table).withColumn(split_col, F.lit(0))
        # Binary search over the key's boundaries, one step per projection so that it stays within codegen.
        for power in reversed(range((self.most_pieces - 1).bit_length())):
            next_split = f"{split_col} + {2**power}"
            is_past_boundary = f"try_element_at(_cuts, {next_split}) <= {sort_key}"
            df = df.withColumn(
                split_col, F.expr(f"if({is_past_boundary}, {next_split}, {split_col})")
            )
        return df.drop("_cuts")

    def _join(self, df: DataFrame, table: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(table), F.expr(f"{_key_hash_expr(self.keys)} = _hash"), "left"
        ).drop("_hash")


class KeySample:
    """A bounded random sample of a table's key hashes and ``order_by`` values.

    It covers ``keys`` and every prefix of them, so one pass serves both leagues and teams.
    A table that fits in one task is counted but not sampled.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ):
        self._spark = df.sparkSession
        self._keys = tuple(keys)
        self._order = tuple(order_by)
        self._points = None
        n_rows = df.count()
        slice_rows = SLICE_ROWS.of(self._spark)
        n_cores = self._spark.sparkContext.defaultParallelism
        self._hot_rows = max(n_rows / MAX_SPLITS, slice_rows)
        self._bulky_rows = max(
            n_rows / MAX_SPLITS, min(slice_rows, n_rows / n_cores * HEAVY_KEY_FRACTION)
        )
        if n_rows <= slice_rows:
            return
        hash_exprs = [
            f"{_key_hash_expr(self._keys[:depth])} AS hash_{depth}"
            for depth in range(1, len(keys) + 1)
        ]
        projected_df = df.selectExpr(
            *hash_exprs,
            *(f"{expr} AS {name}" for name, expr in _order_fields(order_by).items()),
        )
        self._place_type = projected_df.schema[len(keys) :]
        self._fraction = min(1.0, SAMPLES_PER_SPLIT / self._bulky_rows)
        self._points = projected_df.sample(self._fraction, seed=0).toArrow()

    @property
    def is_large(self) -> bool:
        """Whether the table exceeds the per-task row limit."""
        return self._points is not None

    def hot_keys(self) -> HotKeys | None:
        """Return the keys that exceed the per-task row limit, or ``None`` if there are none."""
        return self._larger_than(
            self._keys, self._hot_rows, with_cuts=bool(self._order)
        )

    def bulky_keys(self, keys: Sequence[str]) -> HotKeys | None:
        """Return the values of a key prefix that are hot, or large enough to skew a shuffle."""
        if tuple(keys) != self._keys[: len(keys)]:
            raise ValueError(f"{keys} is not a leading part of {self._keys}")
        return self._larger_than(tuple(keys), self._bulky_rows, with_cuts=False)

    def _larger_than(
        self, keys: tuple[str, ...], rows_per_split: float, with_cuts: bool
    ) -> HotKeys | None:
        if self._points is None:
            return None
        hash_col = f"hash_{len(keys)}"
        order_cols = self._place_type.names
        sample = self._points.sort_by(
            [(name, "ascending") for name in (hash_col, *order_cols)],
            null_placement="at_start",
        )
        hashes, starts, counts = np.unique(
            sample[hash_col].to_numpy(), return_index=True, return_counts=True
        )
        n_splits = np.ceil(counts / (rows_per_split * self._fraction)).astype(np.int32)
        is_hot = n_splits > 1
        if not is_hot.any():
            return None
        hashes, starts, counts, n_splits = (
            hashes[is_hot],
            starts[is_hot],
            counts[is_hot],
            n_splits[is_hot],
        )
        columns = {"_hash": hashes, NUM_SPLITS_COL: n_splits}
        schema = StructType().add("_hash", "long").add(NUM_SPLITS_COL, "integer")
        if with_cuts:
            indices = [
                start + np.arange(1, n) * count // n
                for start, count, n in zip(starts, counts, n_splits)
            ]
            boundaries = (
                sample.select(order_cols)
                .take(np.concatenate(indices))
                .to_struct_array()
                .combine_chunks()
            )
            columns["_cuts"] = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(n_splits - 1)), boundaries
            )
            schema.add("_cuts", ArrayType(self._place_type))
        return HotKeys(
            keys,
            self._order,
            self._spark.createDataFrame(pa.table(columns), schema),
            int(n_splits.max()),
        )
