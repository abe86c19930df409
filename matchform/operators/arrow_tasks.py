"""Helpers for running NumPy code on executors through ``mapInArrow``."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.functions import sql

# Keep batches small, since a single record can hold an entire matrix.
RECORDS_PER_BATCH = 256

Batches = Iterable[pa.RecordBatch]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def map_to_records(
    df: DataFrame, func: Callable[[Batches], Iterator[tuple]], schema: StructType
) -> DataFrame:
    """Map each partition's batches to tuples matching ``schema``. NumPy arrays are flattened to lists."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        records = func(batches)
        while chunk := list(islice(records, RECORDS_PER_BATCH)):
            columns = [
                [v.ravel() if isinstance(v, np.ndarray) else v for v in values]
                for values in zip(*chunk)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def iter_records(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples, converting list values to NumPy arrays."""
    for batch in batches:
        columns = [
            (
                c.to_numpy(zero_copy_only=False)
                if pa.types.is_list(c.type)
                else c.to_pylist()
            )
            for c in batch.columns
        ]
        yield from zip(*columns)


def to_feature_arrays(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length lists to an array of shape ``(n_features, n_rows)``."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def iter_keyed_blocks(
    batches: Batches, n_keys: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield ``(key, matrix)`` for each key in each batch, with nulls as NaN.

    Batches must have ``n_keys`` key columns followed by an array of doubles.
    """
    for batch in filter(len, batches):
        matrix = (
            batch[n_keys]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        if not n_keys:
            yield (), matrix
            continue
        keys = batch.schema.names[:n_keys]
        indexed = pa.table(batch.select(keys)).append_column(
            "_row", pa.array(np.arange(len(matrix)))
        )
        indices_by_key = indexed.group_by(keys, use_threads=False).aggregate(
            [("_row", "list")]
        )
        for *key, indices in iter_records(
            indices_by_key.select([*keys, "_row_list"]).to_batches()
        ):
            yield tuple(key), matrix[indices]


def select_keys_and_values(
    df: DataFrame, keys: Iterable[str], value_exprs: Iterable[str]
) -> DataFrame:
    """Select the key columns and pack the SQL expressions into a ``_values`` array, for ``iter_keyed_blocks``.

    Spark transfers one array column to Python several times faster than the equivalent separate columns.
    """
    return df.selectExpr(
        *keys, f"{sql.array(f'double({expr})' for expr in value_exprs)} AS _values"
    )
