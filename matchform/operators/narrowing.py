"""Exact quantiles of columns that are too large to sort in one task.

A histogram identifies the bins that contain the target ranks. Those bins are refined until they fit in a task,
and only their values are sorted. Only bin counts and these few values are shuffled. Two passes handle about
a hundred million rows, and each additional pass handles thousands of times more.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.functions import sql
from matchform.operators.arrow_tasks import (
    Batches,
    iter_keyed_blocks,
    map_to_records,
    iter_records,
    register_pickle_by_value,
)
from matchform.operators.lookup import lookup_join, total_bytes_expr
from matchform.settings import GROUP_CELLS
from matchform.sources.scratch import materialize_with_metrics

register_pickle_by_value(__name__)

# Number of bins on each side of zero in the first pass, and number of sub-bins per bin in each refinement pass.
INITIAL_BINS = 1_024
REFINEMENT_BINS = 8_192

_MISSING_BIN = 2 * INITIAL_BINS + 1

# Maximum initial histograms (50 kB per column) a task buffers before it flushes the least recently used one.
MAX_OPEN_HISTOGRAMS = 32

# Rows binned per chunk, small enough to keep every step in the CPU cache.
CHUNK_ROWS = 256

# A task flushes the values it has collected from unresolved bins once its buffer reaches this size.
MAX_HELD_VALUES = 1_000_000

# Spark sends Python 10,000 records per batch, so chunks of this many values give 20 MB batches.
VALUES_PER_CHUNK = 256

# Each bin has a value count (n), bounds (low, high), a count of smaller values (below) and its target ranks (ranks).
_COLUMN_FIELDS = ("column_no", "n_values", "n_missing")
_BIN_FIELDS = (*_COLUMN_FIELDS, "below", "n", "low", "high", "ranks")
_RANKS_IN_BIN = "filter(ranks, rank -> rank >= below AND rank < below + n)"


def quantiles_by_narrowing(
    rows: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    fill_with_median: bool,
    pools: DataFrame | None,
) -> DataFrame:
    """Compute ``exact_quantiles`` for the doubles in the ``_values`` array, each identified by its ``column_no``."""
    group_cols = (
        list(by)
        if pools is None
        else [name for name in pools.columns if name not in by]
    )
    n_imputed_expr = "n_missing" if fill_with_median else "0"
    positions_expr = sql.array(
        f"{sql.double(p)} * (n_values + {n_imputed_expr} - 1)"
        for p in quantiles.values()
    )
    ranks_expr = _neighbouring_ranks_expr(positions_expr, n_imputed_expr)
    median_expr = "_picked[0] + (_picked[1] - _picked[0]) / 2"
    quantile_exprs = (
        f"_near[{2 * i + 2}] + (_near[{2 * i + 3}] - _near[{2 * i + 2}]) * (_positions[{i}] % 1) AS {name}"
        for i, name in enumerate(quantiles)
    )
    return (
        _select_ranks(rows, by, group_cols, pools, ranks_expr)
        .groupBy(*group_cols, *_COLUMN_FIELDS)
        .agg(F.expr("map_from_entries(collect_set(struct(rank, value))) AS _at"))
        .selectExpr(
            "*",
            f"transform({ranks_expr}, rank -> _at[rank]) AS _picked",
            f"{positions_expr} AS _positions",
        )
        .selectExpr(
            "*", f"transform(_picked, value -> coalesce(value, {median_expr})) AS _near"
        )
        .selectExpr(*group_cols, *_COLUMN_FIELDS, *quantile_exprs)
    )


def _neighbouring_ranks_expr(positions_expr: str, n_imputed_expr: str) -> str:
    """Build an expression for the zero-based ranks on either side of the median, then of each position.

    Imputed values form one contiguous run in the middle of the sorted column. A rank inside that run is null,
    and a rank above it is shifted down by the run's length, ``n_imputed_expr``.
    """
    neighbours_expr = f"flatten(transform({positions_expr}, place -> array(floor(place), ceil(place))))"
    adjusted_rank = f"CASE WHEN at < n_values DIV 2 THEN at WHEN at - {n_imputed_expr} >= n_values DIV 2 THEN at - {n_imputed_expr} END"
    return f"concat(array((n_values - 1) DIV 2, n_values DIV 2), transform({neighbours_expr}, at -> {adjusted_rank}))"


def _extract_rank_values(
    bins_df: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return one row per target ``rank`` with its ``value``."""
    ranks_df = bins_df.selectExpr("*", "explode(array_compact(ranks)) AS rank")
    return ranks_df.selectExpr(
        *group_cols, *_COLUMN_FIELDS, "rank", f"{value} AS value"
    )


def _select_ranks(
    rows: DataFrame,
    by: Sequence[str],
    group_cols: Sequence[str],
    pools: DataFrame | None,
    ranks_expr: str,
) -> DataFrame:
    """Find the values at the target ranks by iteratively refining the bins that contain them."""
    bin_struct = sql.struct(
        _BIN_FIELDS if pools is None else [*group_cols, *_BIN_FIELDS]
    )
    bins_df = _build_initial_histogram(rows, by, group_cols, pools, ranks_expr)
    result_dfs = []
    while True:
        bins_df = bins_df.withColumn("ranks", F.expr(_RANKS_IN_BIN)).where(
            "size(ranks) > 0"
        )
        state_df = (
            (bins_df if pools is None else bins_df.join(pools, group_cols))
            .groupBy(*by)
            .agg(
                F.expr(f"collect_list(if(low < high, {bin_struct}, NULL)) AS _open"),
                F.expr(f"collect_list(if(low < high, NULL, {bin_struct})) AS _settled"),
            )
        )
        state_df, metrics = materialize_with_metrics(
            state_df,
            n_bytes=total_bytes_expr(state_df),
            fullest="max(array_max(_open.n))",
        )
        result_dfs.append(
            _extract_rank_values(
                state_df.selectExpr(*by, "inline(_settled)"), group_cols, "low"
            )
        )
        if metrics["fullest"] is None:
            break
        if metrics["fullest"] <= GROUP_CELLS.of(rows.sparkSession):
            result_dfs.append(
                _extract_rank_values_by_sorting(
                    rows, state_df.selectExpr(*by, "inline(_open)"), by, group_cols
                )
            )
            break
        candidates_df = (
            lookup_join(
                rows, state_df.select(*by, "_open"), by, "inner", metrics["n_bytes"]
            )
            .selectExpr(*by, "_values", "inline(_open)")
            .selectExpr("*", "_values[column_no] AS value")
            .where("value >= low AND value <= high")
        )
        bins_df = _split_bins(candidates_df, group_cols)
    return reduce(DataFrame.unionByName, result_dfs)


def _extract_rank_values_by_sorting(
    rows: DataFrame, bins_df: DataFrame, by: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Sort unresolved bins that each fit in a task, returning the same schema as ``_extract_rank_values``.

    The bins are safe to collect: a group of millions of rows has only a few per column.
    """
    bin_ids, ranges = {}, defaultdict(list)
    for bin_row in bins_df.toArrow().to_pylist():
        column_key = tuple(bin_row[name] for name in (*group_cols, *_COLUMN_FIELDS))
        bin_id = bin_ids.setdefault(
            (column_key, bin_row["below"], tuple(bin_row["ranks"])), len(bin_ids)
        )
        ranges[tuple(bin_row[name] for name in by)].append(
            (bin_id, bin_row["column_no"], bin_row["low"], bin_row["high"])
        )
    target_bins, ranges = map(
        rows.sparkSession.sparkContext.broadcast, (list(bin_ids), dict(ranges))
    )

    def select_rank_values(batches: Batches) -> Iterator[tuple]:
        for bin_id, chunks in groupby(iter_records(batches), itemgetter(0)):
            column_key, rank_offset, ranks = target_bins.value[bin_id]
            values = np.sort(np.frombuffer(b"".join(packed for _, packed in chunks)))
            yield from (
                (*column_key, rank, values[rank - rank_offset]) for rank in ranks
            )

    chunk_schema = StructType().add("number", "long").add("packed", "binary")
    chunks_df = map_to_records(
        rows,
        lambda batches: _iter_range_chunks(
            ranges.value, iter_keyed_blocks(batches, len(by))
        ),
        chunk_schema,
    )
    partitioned_df = chunks_df.repartition("number").sortWithinPartitions("number")
    return map_to_records(
        partitioned_df,
        select_rank_values,
        _extract_rank_values(bins_df, group_cols, "low").schema,
    )


def _iter_range_chunks(
    ranges: Mapping[tuple, list[tuple]], blocks: Iterator[tuple[tuple, np.ndarray]]
) -> Iterator[tuple]:
    """Yield ``(bin_id, packed values)`` chunks for each key's column ranges. Each range lies within one initial bin."""
    buffers = defaultdict(list)
    n_buffered = 0
    target_indices = {}

    def flush() -> Iterator[tuple]:
        while buffers:
            key, parts = buffers.popitem()
            column_indices, values = map(np.concatenate, zip(*parts))
            columns = {
                col_idx: np.sort(values[column_indices == col_idx])
                for col_idx in {col_idx for _, col_idx, _, _ in ranges[key]}
            }
            for bin_id, col_idx, low, high in ranges[key]:
                range_values = columns[col_idx][
                    columns[col_idx]
                    .searchsorted(low) : columns[col_idx]
                    .searchsorted(high, "right")
                ]
                for start in range(0, len(range_values), VALUES_PER_CHUNK):
                    yield bin_id, range_values[
                        start : start + VALUES_PER_CHUNK
                    ].tobytes()

    for key, block in blocks:
        if key not in ranges:
            continue
        if key not in target_indices:
            _, column_indices, lower_bounds, _ = map(np.array, zip(*ranges[key]))
            target_indices[key] = _flat_bin_indices(lower_bounds, column_indices)
        is_target_bin = np.zeros(block.shape[1] * (_MISSING_BIN + 1), bool)
        is_target_bin[target_indices[key]] = True
        for bin_indices, values in _iter_indexed_chunks(block):
            match_indices = np.flatnonzero(is_target_bin.take(bin_indices))
            buffers[key].append((match_indices % block.shape[1], values[match_indices]))
            n_buffered += len(match_indices)
        if n_buffered >= MAX_HELD_VALUES:
            yield from flush()
            n_buffered = 0
    yield from flush()


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: str
) -> DataFrame:
    return values.groupBy(*keys, F.expr(f"{bin_expr} AS _bin")).agg(
        F.expr("count(*) AS n"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )


def _build_initial_histogram(
    rows: DataFrame,
    by: Sequence[str],
    group_cols: Sequence[str],
    pools: DataFrame | None,
    ranks_expr: str,
) -> DataFrame:
    """Build a histogram that covers all doubles, so no value range is needed. Missing values go in the last bin."""
    merge_aggs = (
        F.expr("sum(n) AS n"),
        F.expr("min(low) AS low"),
        F.expr("max(high) AS high"),
    )
    bins_df = (
        _build_partial_histograms(rows, by)
        .groupBy(*by, "column_no", "_bin")
        .agg(*merge_aggs)
    )
    if pools is not None:
        bins_df = (
            bins_df.join(pools, list(by))
            .groupBy(*group_cols, "column_no", "_bin")
            .agg(*merge_aggs)
        )
    window_prefix = f"{sql.window([*group_cols, 'column_no'], ['_bin NULLS LAST'])} ROWS BETWEEN UNBOUNDED PRECEDING"
    return bins_df.selectExpr(
        "*",
        f"sum(if(_bin IS NULL, 0, n)) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS n_values",
        f"sum(if(_bin IS NULL, n, 0)) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS n_missing",
        f"sum(n) OVER ({window_prefix} AND CURRENT ROW) - n AS below",
    ).selectExpr("*", f"{ranks_expr} AS ranks")


def _build_partial_histograms(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build per-task partials of the initial histogram. Counting whole blocks avoids exploding values into rows."""
    schema = rows.schema[: len(by)].add("column_no", "integer").add("_bin", "long")
    schema = schema.add("n", "long").add("low", "double").add("high", "double")
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(
        key: tuple, counts: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> pa.RecordBatch:
        nonempty = np.flatnonzero(counts)
        column_indices, bins = np.divmod(nonempty, _MISSING_BIN + 1)
        bins, low, high = (
            pa.array(array, mask=bins == _MISSING_BIN)
            for array in (bins, low[nonempty], high[nonempty])
        )
        key_arrays = (
            pa.repeat(pa.scalar(value, field.type), len(nonempty))
            for value, field in zip(key, arrow_schema)
        )
        return pa.record_batch(
            [
                *key_arrays,
                column_indices.astype(np.int32),
                bins,
                counts[nonempty],
                low,
                high,
            ],
            schema=arrow_schema,
        )

    def aggregate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        histograms = {}
        for key, block in iter_keyed_blocks(batches, len(by)):
            histograms[key] = _update_histogram(block, histograms.pop(key, None))
            if len(histograms) > MAX_OPEN_HISTOGRAMS:
                lru_key = next(iter(histograms))
                yield to_record_batch(lru_key, *histograms.pop(lru_key))
        yield from (
            to_record_batch(key, *histogram) for key, histogram in histograms.items()
        )

    return rows.mapInArrow(aggregate_partition, schema)


def _update_histogram(
    block: np.ndarray, histogram: tuple[np.ndarray, ...] | None
) -> tuple[np.ndarray, ...]:
    """Update the count, minimum and maximum of each column's bins with a block of rows."""
    n_bins = block.shape[1] * (_MISSING_BIN + 1)
    counts, low, high = histogram or (
        np.zeros(n_bins, np.int64),
        np.full(n_bins, np.inf),
        np.full(n_bins, -np.inf),
    )
    with np.errstate(invalid="ignore"):
        for bin_indices, values in _iter_indexed_chunks(block):
            np.add.at(counts, bin_indices, 1)
            np.minimum.at(low, bin_indices, values)
            np.maximum.at(high, bin_indices, values)
    return counts, low, high


def _iter_indexed_chunks(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``_flat_bin_indices`` and values of each chunk of rows, flattened in row-major order."""
    for start in range(0, len(block), CHUNK_ROWS):
        values = block[start : start + CHUNK_ROWS]
        yield _flat_bin_indices(
            values, np.arange(block.shape[1])
        ).ravel(), values.ravel()


def _flat_bin_indices(values: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
    """Return the index of each value's initial bin in the flattened histogram of all columns."""
    # Every step is monotonic even in floating point, so bins never overlap.
    bins = np.floor(
        np.copysign(INITIAL_BINS - INITIAL_BINS / (1 + np.abs(values)), values)
    )
    bins[~np.isfinite(values)] = _MISSING_BIN - INITIAL_BINS
    return bins.astype(np.int64) + (column_indices * (_MISSING_BIN + 1) + INITIAL_BINS)


def _split_bins(candidates_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a finer histogram of the values in the unresolved bins."""
    parent_keys = [*group_cols, *_COLUMN_FIELDS, "below"]
    refined_df = _build_histogram(
        candidates_df,
        [*parent_keys, "ranks"],
        f"floor((value - low) / (high - low) * {REFINEMENT_BINS})",
    )
    parent_window = f"{sql.window(parent_keys, ['_bin'])} ROWS UNBOUNDED PRECEDING"
    return refined_df.withColumn(
        "below", F.expr(f"below + sum(n) OVER ({parent_window}) - n")
    )
