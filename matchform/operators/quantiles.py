"""Quantiles of many columns at once, for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task, regardless of cardinality. This
module counts the groups first. Small groups are sorted within tasks, one column at a time, while large
groups use histogram refinement.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.operators.arrow_tasks import (
    Batches,
    iter_keyed_blocks,
    select_keys_and_values,
    map_to_records,
    iter_records,
)
from matchform.operators.lookup import split_by_group_size
from matchform.operators.narrowing import VALUES_PER_CHUNK, quantiles_by_narrowing
from matchform.operators.summaries import get_merge_bucket_count

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A sketch's relative rank error is at most 1 / accuracy, and the two-stage merge doubles that bound.
SKETCH_ACCURACY = 2_500
MAX_MERGE_BUCKETS = 512


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    fill_with_median: bool = False,
    pools: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per group and column with ``column_name``, ``n_values``, ``n_missing`` and the named quantiles.

    Quantiles are linearly interpolated. Nulls and non-finite values are skipped, or imputed with the median
    if ``fill_with_median`` is set. The ``by`` columns must not contain nulls. The input is scanned several
    times, so it should be materialized.

    ``pools`` is a small lookup table that maps ``by`` values to pools, identified by its other columns.
    Quantiles are then computed per pool, and pools may overlap. Pass the row count, or any upper bound on
    it, as ``n_rows`` to avoid counting the table.
    """
    rows = select_keys_and_values(rows, by, map(sql.quoted, columns))
    # Sorting replicates a value to every pool it belongs to, so overlapping pools reach the size limit sooner.
    max_fanout = (
        1
        if pools is None
        else pools.groupBy(*by).count().agg(F.max("count")).first()[0] or 1
    )
    dfs_by_size = split_by_group_size(
        rows, by if pools is None else [], cells_per_row=max_fanout, n_rows=n_rows
    )
    result_dfs = [
        quantile_fn(subset_df, by, quantiles, fill_with_median, pools)
        for quantile_fn, subset_df in zip(
            (_quantiles_by_sorting, quantiles_by_narrowing), dfs_by_size
        )
        if subset_df is not None
    ]
    combined_df = reduce(DataFrame.unionByName, result_dfs)
    return combined_df.selectExpr(
        *(
            _column_name_expr(columns) if name == "column_no" else name
            for name in combined_df.columns
        )
    )


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    fill_with_median: bool = False,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass using sketches. Columns must contain only finite values and nulls.

    Each quantile has a rank error below 0.1% of the row count. Median imputation requires an extra count and
    is only supported for ungrouped input.
    """
    quoted_cols = [sql.quoted(name) for name in columns]
    column_probs = [list(quantiles.values())] * len(columns)
    if fill_with_median:
        if by:
            raise ValueError(
                "Approximate quantiles of filled columns cannot be grouped"
            )
        n_rows, *counts = rows.selectExpr(
            "count(*)", *(f"count({name})" for name in quoted_cols)
        ).first()
        column_probs = [
            [
                _quantile_before_imputation(p, n_values, n_rows)
                for p in quantiles.values()
            ]
            for n_values in counts
        ]
    column_probs = [
        sql.array(map(sql.double, probabilities)) for probabilities in column_probs
    ]
    sketch_fn = (
        _sketch_quantiles_two_stage
        if get_merge_bucket_count(rows.sparkSession) > 1
        else _sketch_quantiles
    )
    quantile_exprs = (
        f"_quantiles[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return sketch_fn(rows, quoted_cols, by, column_probs).selectExpr(
        *by, _column_name_expr(columns), "n_values", "n_missing", *quantile_exprs
    )


def _sketch_quantiles(
    rows: DataFrame,
    quoted_cols: Sequence[str],
    by: Sequence[str],
    wanted: Sequence[str],
) -> DataFrame:
    column_stats_expr = sql.array(
        f"struct(count({name}) AS n_values, count(*) - count({name}) AS n_missing, "
        f"approx_percentile(double({name}), {probabilities}, {SKETCH_ACCURACY}) AS _quantiles)"
        for name, probabilities in zip(quoted_cols, wanted)
    )
    stats_df = rows.groupBy(*by).agg(F.expr(f"{column_stats_expr} AS _columns"))
    return stats_df.selectExpr(*by, "posexplode(_columns) AS (column_no, _one)").select(
        *by, "column_no", "_one.*"
    )


def _sketch_quantiles_two_stage(
    rows: DataFrame,
    quoted_cols: Sequence[str],
    by: Sequence[str],
    wanted: Sequence[str],
) -> DataFrame:
    """Reduce each bucket of sketches to evenly spaced quantiles, then merge the buckets.

    On a large cluster, there are too many sketches to merge in a single task.
    """
    bucket = F.spark_partition_id() % min(
        get_merge_bucket_count(rows.sparkSession), MAX_MERGE_BUCKETS
    )
    grid_csv = ",".join(
        str((step + 0.5) / SKETCH_ACCURACY) for step in range(SKETCH_ACCURACY)
    )
    grid_expr = f"CAST(split('{grid_csv}', ',') AS ARRAY<DOUBLE>)"
    partials_df = _sketch_quantiles(
        rows.withColumn("_lot", bucket),
        quoted_cols,
        [*by, "_lot"],
        [grid_expr] * len(quoted_cols),
    )
    grouped_points = partials_df.selectExpr(
        "*", "posexplode_outer(_quantiles) AS (_step, _point)"
    ).groupBy(*by, "column_no")
    count_aggs = (
        F.expr(f"sum(if(_step > 0, 0, {count_col})) AS {count_col}")
        for count_col in ("n_values", "n_missing")
    )
    merged_df = grouped_points.agg(
        *count_aggs, F.expr(f"percentile(_point, {grid_expr}, n_values) AS _points")
    )
    nearest_expr = (
        f"_points[least(int(probability * {SKETCH_ACCURACY}), {SKETCH_ACCURACY - 1})]"
    )
    return merged_df.selectExpr(
        "*",
        f"transform({sql.array(wanted)}[column_no], probability -> {nearest_expr}) AS _quantiles",
    )


def _quantile_before_imputation(
    probability: float, n_values: int, n_rows: int
) -> float:
    """Map a probability in the median-imputed column to the equivalent probability among its non-null values."""
    lower_tail = probability * n_rows / max(n_values, 1)
    upper_tail = (1 - probability) * n_rows / max(n_values, 1)
    return min(lower_tail, 0.5) if probability <= 0.5 else max(1 - upper_tail, 0.5)


def _quantiles_by_sorting(
    rows: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    fill_with_median: bool,
    pools: DataFrame | None,
) -> DataFrame:
    """Compute quantiles for groups whose columns each fit in a task. Values are shuffled as packed binary chunks."""
    probabilities = list(quantiles.values())

    def pack_columns(batches: Batches) -> Iterator[tuple]:
        for key, block in iter_keyed_blocks(batches, len(by)):
            columns = np.ascontiguousarray(block.T)
            for col_idx, (column, is_finite) in enumerate(
                zip(columns, np.isfinite(columns))
            ):
                values = column[is_finite]
                # The first chunk carries the block's row count, so it is emitted even if the column has no values.
                for start in range(0, len(values) or 1, VALUES_PER_CHUNK):
                    yield *key, col_idx, 0 if start else len(column), values[
                        start : start + VALUES_PER_CHUNK
                    ].tobytes()

    def compute_quantiles(batches: Batches) -> Iterator[tuple]:
        for key, records in groupby(
            iter_records(batches), key=lambda record: record[:-2]
        ):
            *_, row_counts, chunks = zip(*records)
            values = np.frombuffer(b"".join(chunks))
            n_values = len(values)
            n_missing = sum(row_counts) - len(values)
            if n_values and fill_with_median:
                values = np.append(values, np.full(n_missing, np.median(values)))
            quantile_values = (
                np.quantile(values, probabilities)
                if n_values
                else [None] * len(probabilities)
            )
            yield *key, n_values, n_missing, *quantile_values

    chunk_schema = (
        rows.schema[: len(by)]
        .add("column_no", "integer")
        .add("n_rows", "long")
        .add("packed", "binary")
    )
    chunks_df = map_to_records(rows, pack_columns, chunk_schema)
    if pools is not None:
        chunks_df = pools.join(chunks_df, list(by)).drop(*by)
    key_cols = chunks_df.columns[:-2]
    result_schema = (
        chunks_df.schema[:-2].add("n_values", "long").add("n_missing", "long")
    )
    for name in quantiles:
        result_schema.add(name, "double")
    return map_to_records(
        chunks_df.repartition(*key_cols).sortWithinPartitions(*key_cols),
        compute_quantiles,
        result_schema,
    )


def _column_name_expr(columns: Sequence[str]) -> str:
    return f"{sql.array(map(sql.text, columns))}[column_no] AS column_name"
