"""Aggregate each group into a small matrix, for statistics that need one matrix product per batch of rows.

As SQL aggregates, these would need hundreds or thousands of buffers per group. Instead, each task reduces its
Arrow batches to a partial summary per group, and only the summaries are shuffled and merged. No task holds a
whole group in memory.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from matchform.operators.arrow_tasks import (
    Batches,
    iter_keyed_blocks,
    select_keys_and_values,
    map_to_records,
    iter_records,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Partial summaries are merged in two stages. The first stage uses one bucket per this many shuffle partitions.
PARTITIONS_PER_MERGE_BUCKET = 256

# Maximum partial summaries a task buffers before it flushes the least recently used one.
MAX_OPEN_GROUPS = 512


class MatrixAggregator(NamedTuple):
    """Functions to reduce a block of rows to a matrix with ``width`` columns, and to merge two such matrices."""

    width: int
    create: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]


def get_merge_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for the first merge stage. Fewer than two means a single-stage merge."""
    return (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // PARTITIONS_PER_MERGE_BUCKET
    )


def summarize(
    df: DataFrame,
    by: Sequence[str],
    value_exprs: Sequence[str],
    aggregator: MatrixAggregator,
) -> DataFrame:
    """Return one row per group with ``n_rows`` and the ``summary`` matrix of ``value_exprs``, flattened row-major."""
    width, create, merge = aggregator
    df = select_keys_and_values(df, by, value_exprs)
    schema = (
        df.schema[: len(by)]
        .add("n_rows", "long")
        .add("summary", ArrayType(DoubleType()))
    )

    def aggregate_partition(batches: Batches) -> Iterator[tuple]:
        buffers = {}
        for key, block in iter_keyed_blocks(batches, len(by)):
            n_rows, acc = buffers.pop(key, (0, None))
            buffers[key] = n_rows + len(block), (
                merge(acc, create(block)) if n_rows else create(block)
            )
            if len(buffers) > MAX_OPEN_GROUPS:
                lru_key = next(iter(buffers))
                yield *lru_key, *buffers.pop(lru_key)
        yield from ((*key, *state) for key, state in buffers.items())

    def merge_partials(batches: Batches) -> Iterator[tuple]:
        for key, partials in groupby(
            iter_records(batches), key=lambda record: record[:-2]
        ):
            n_rows, acc = 0, None
            for *_, count, flat_summary in partials:
                partial = flat_summary.reshape(-1, width)
                n_rows, acc = n_rows + count, merge(acc, partial) if n_rows else partial
            yield *key, n_rows, acc

    def merge_within_partitions(shuffled_df: DataFrame) -> DataFrame:
        return map_to_records(
            shuffled_df.sortWithinPartitions(*by) if by else shuffled_df,
            merge_partials,
            schema,
        )

    partials_df = map_to_records(df, aggregate_partition, schema)
    n_buckets = get_merge_bucket_count(df.sparkSession)
    if n_buckets > 1:
        partials_df = merge_within_partitions(
            partials_df.repartition(*by, F.pmod(F.xxhash64("summary"), n_buckets))
        )
    return merge_within_partitions(
        partials_df.repartition(*by) if by else partials_df.repartition(1)
    )


def explode_summaries(
    summaries_df: DataFrame, by: Sequence[str], n_entries: int, fields: Sequence[str]
) -> DataFrame:
    """Explode each summary matrix into rows, indexed from 0 in ``entry``. Empty, ungrouped input gives rows of nulls."""
    if not by:
        summaries_df = summaries_df.selectExpr("first(summary) AS summary")
    field_exprs = (
        f"summary[entry * {len(fields)} + {index}] AS {name}"
        for index, name in enumerate(fields)
    )
    return summaries_df.selectExpr(
        "*", f"explode(sequence(0, {n_entries - 1})) AS entry"
    ).selectExpr(*by, "entry", *field_exprs)
