"""Data completeness reports. Only nulls count as missing; an empty string is a value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from matchform.functions import sql
from matchform.functions.numeric import nullify_non_finite
from matchform.sources.scratch import create_small_df

# A numeric column is kept if at least this fraction of its values is non-null.
MIN_NON_NULL_FRACTION = 0.5

# Distinct counts use HyperLogLog sketches with 2 ** 14 registers, for a standard error below 1%.
SKETCH_BITS = 14


def count_present_values(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and column: ``column_name``, non-null count ``n_present`` and group size ``n_rows``."""
    counts_df = df.groupBy(*group_by).agg(*map(F.expr, cell_count_exprs(df.columns)))
    return _unpivot_counts(counts_df, df.columns).select(
        *group_by, "column_name", "n_present", "n_rows"
    )


def cell_count_exprs(columns: Sequence[str]) -> list[str]:
    """Return the aggregates that ``missing_values_from_counts`` needs, so they can run in one pass with others."""
    return [
        "count(*) AS n_rows",
        f"{sql.array(f'count({sql.quoted(name)})' for name in columns)} AS _counts",
    ]


def missing_values_from_counts(
    counts_df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Build the ``summarize_missing_values`` report from rows aggregated with ``cell_count_exprs(columns)``."""
    return (
        _unpivot_counts(counts_df, columns)
        .filter("n_present < n_rows")
        .selectExpr(
            *group_by,
            "column_name",
            "n_rows - n_present AS n_missing",
            "n_rows",
            "100D * (n_rows - n_present) / n_rows AS percent_missing",
            "aggregate(_counts, 0L, (total, present) -> total + n_rows - present) AS total_missing",
        )
    )


def summarize_missing_values(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return, per group, the null count and percentage of each column with nulls, and the group's total null count."""
    return missing_values_from_counts(
        df.groupBy(*group_by).agg(*map(F.expr, cell_count_exprs(df.columns))),
        df.columns,
        group_by,
    )


def _unpivot_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    exploded = counts_df.selectExpr("*", "posexplode(_counts) AS (_place, n_present)")
    return exploded.selectExpr(
        "*", f"{sql.array(map(sql.text, columns))}[_place] AS column_name"
    )


def without_sparse_columns(
    df: DataFrame, min_fraction: float = MIN_NON_NULL_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Drop mostly null numeric columns, and return the result with a report of which columns were kept.

    Non-finite numbers become null. The remaining numeric columns come first, followed by the non-numeric ones.
    """
    df = nullify_non_finite(df)
    counts = {row.column_name: row for row in count_present_values(df).collect()}
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    output_columns = [
        name
        for name in numeric_columns
        if counts[name].n_present >= min_fraction * counts[name].n_rows
    ]
    output_columns += [name for name in df.columns if name not in numeric_columns]
    positions = {
        name: position for position, name in enumerate(output_columns, start=1)
    }
    report_rows = [
        (
            name,
            name in numeric_columns,
            count.n_present,
            count.n_rows,
            name in output_columns,
            positions.get(name),
        )
        for name, count in counts.items()
    ]
    report = create_small_df(
        df.sparkSession,
        report_rows,
        "column_name STRING, is_numeric BOOLEAN, n_present BIGINT, n_rows BIGINT, kept BOOLEAN, new_position INT",
    )
    return df.selectExpr(*map(sql.quoted, output_columns)), report


def summarize_feed(feed: DataFrame) -> DataFrame:
    """Return each league's row count, date range, and approximate distinct match and team counts (HyperLogLog)."""

    def hll_sketch_expr(column: str) -> str:
        # Hash first because hll_sketch_agg skips empty strings.
        return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"

    return feed.groupBy("league").agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.expr(f"hll_sketch_estimate({hll_sketch_expr('game_id')}) AS approx_matches"),
        F.expr(
            f"hll_sketch_estimate(hll_union({hll_sketch_expr('home_team')}, {hll_sketch_expr('away_team')})) AS approx_teams"
        ),
    )
