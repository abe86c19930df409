"""Window functions over groups that may be too large for one task.

A window shuffles all rows of a key to a single task. To handle skew, each hot key is first split into
consecutive slices, which become separate window partitions. Each slice then receives context from the
preceding ones: copies of the few rows in a trailing frame's lookback, or an offset for row numbering.
Without hot keys, every method falls back to a plain window.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.operators.hot_keys import NUM_SPLITS_COL, HotKeys, KeySample
from matchform.operators.top import top_n_per_key

SLICE_COL = "_slice"
CARRIED_COL = "_carried"

# Means are rewritten as sums of lags only when the lagged field count is above Spark's whole-stage codegen limit
# (a single fused method would be too long to compile) and low enough to keep rows narrow.
LAG_FIELD_COUNT_RANGE = range(101, 241)


@dataclass(frozen=True)
class TrailingAggregate:
    """A SQL aggregate over a group's latest ``rows`` rows, ending ``skip`` rows before the current one.

    ``lane`` lists extra partition columns: only rows that match the current row on them are included.
    """

    aggregate: str
    rows: int
    skip: int = 0
    lane: tuple[str, ...] = ()

    def __post_init__(self):
        if self.rows < 1 or self.skip < 0:
            raise ValueError(
                f"A window needs at least one row and cannot look ahead: {self}"
            )

    @property
    def reach(self) -> int:
        """The lookback: how many rows before the current one the frame starts."""
        return self.rows + self.skip - 1

    @property
    def averaged(self) -> str | None:
        """The column name if the aggregate is a plain ``avg(column)``, otherwise None."""
        match = re.fullmatch(r"avg\((\w+)\)", self.aggregate)
        return match and match[1]

    def over(self, window: str) -> str:
        """Build the window expression for the given partitioning and ordering."""
        return f"{self.aggregate} OVER ({window} ROWS BETWEEN {self.reach} PRECEDING AND {self.skip} PRECEDING)"


@dataclass(frozen=True)
class PreviousValue(TrailingAggregate):
    """The previous row's value of an expression, which is passed as ``aggregate``."""

    rows: int = 1
    skip: int = 1

    def over(self, window: str) -> str:
        """Build a ``lag`` expression, which needs no sliding frame."""
        return f"lag({self.aggregate}, {self.skip}) OVER ({window})"


def get_required_context(
    aggregates: Mapping[str, TrailingAggregate],
) -> tuple[int, list[str]]:
    """Return the lookback and sub-partition columns that ``OrderedGroups.split`` needs for these aggregates."""
    frames = aggregates.values()
    return max([1, *(frame.reach for frame in frames)]), sorted(
        {name for frame in frames for name in frame.lane}
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, which is ascending and has no ties within a group.

    ``is_large`` marks a table as big enough to justify a plan that takes longer to compile.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None
    is_large: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Create an instance, sampling the rows to detect the hot keys that need splitting."""
        return cls(keys, order, KeySample(df, keys, order).hot_keys())

    @property
    def partition(self) -> list[str]:
        """The columns that identify a task-sized window partition after ``split``."""
        return [*self.keys, SLICE_COL] if self.hot else list(self.keys)

    def window(self, *extra_partition_cols: str) -> str:
        """Build a window specification, without a frame, for the output of ``split``."""
        return sql.window([*self.partition, *extra_partition_cols], self.order)

    def trailing(
        self,
        df: DataFrame,
        aggregates: Mapping[str, TrailingAggregate],
        extra_partition_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Add trailing aggregates to every row."""
        return self.rejoin(
            self.evaluate(
                self.split(df, *get_required_context(aggregates)),
                aggregates,
                extra_partition_cols,
            )
        )

    def number(
        self, df: DataFrame, row_number_col: str, size: str | None = None
    ) -> DataFrame:
        """Add a one-based row number within each group, and optionally the group's row count as ``size``."""
        return self.rejoin(
            self.count_so_far(self.split(df, reach=0), row_number_col, total=size)
        )

    def split(
        self,
        df: DataFrame,
        reach: int,
        subpartition_cols: Sequence[str] = (),
        carry_condition: str = "true",
    ) -> DataFrame:
        """Split hot groups into slices, and copy the preceding ``reach`` rows of every sub-partition into each slice.

        Only rows that satisfy ``carry_condition`` are copied. Finding them scans ``df`` a second time.
        """
        if not self.hot:
            return df
        sliced_df = self.hot.cut(df, SLICE_COL).withColumn(CARRIED_COL, F.lit(False))
        if not reach:
            return sliced_df
        eligible_df = sliced_df.filter(
            f"{NUM_SPLITS_COL} IS NOT NULL AND ({carry_condition})"
        )
        tail_df = top_n_per_key(
            eligible_df,
            [*self.partition, *subpartition_cols],
            self.order,
            reach,
            "_age",
            last=True,
        )
        # A row is needed up to the slice of the row that evicts it from the frame, which may be several slices later.
        cross_slice_window = sql.window([*self.keys, *subpartition_cols], self.order)
        overlap_df = (
            tail_df.selectExpr(
                "*",
                f"coalesce(lead({SLICE_COL}, {reach}) OVER ({cross_slice_window}), {NUM_SPLITS_COL} - 1) AS _until",
            )
            .filter(f"_until > {SLICE_COL}")
            .withColumns(
                {
                    SLICE_COL: F.expr(f"explode(sequence({SLICE_COL} + 1, _until))"),
                    CARRIED_COL: F.lit(True),
                }
            )
        )
        return sliced_df.unionByName(overlap_df.drop("_age", "_until"))

    def evaluate(
        self,
        df: DataFrame,
        aggregates: Mapping[str, TrailingAggregate],
        extra_partition_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Add trailing aggregates to the output of ``split``.

        ``extra_partition_cols`` must be constant within a slice, and ``df`` must already be partitioned by them.
        Windows with fewer partition columns run first, so the others reuse their shuffle.
        """
        for subpartition_cols in sorted(
            {frame.lane for frame in aggregates.values()}, key=len
        ):
            window = self.window(*extra_partition_cols, *subpartition_cols)
            frames = {
                name: frame
                for name, frame in aggregates.items()
                if frame.lane == subpartition_cols
            }
            lag_exprs, mean_exprs = (
                _rewrite_means_with_lags(df, frames, window)
                if self.is_large
                else ({}, {})
            )
            agg_exprs = (
                f"{mean_exprs.get(name) or frame.over(window)} AS {name}"
                for name, frame in frames.items()
            )
            if lag_exprs:
                df = df.selectExpr("*", *sql.alias_exprs(lag_exprs)).selectExpr(
                    *map(sql.quoted, df.columns), *agg_exprs
                )
            else:
                df = df.selectExpr("*", *agg_exprs)
        return df

    def count_so_far(
        self,
        df: DataFrame,
        output_col: str,
        condition: str = "true",
        total: str | None = None,
    ) -> DataFrame:
        """Add a running count of rows matching ``condition``, and optionally the group's ``total``, after ``split``."""
        columns = [sql.quoted(column) for column in df.columns]
        count_expr = (
            f"count_if(({condition}) AND NOT {CARRIED_COL})"
            if self.hot
            else f"count_if({condition})"
        )
        running_expr = f"{count_expr} OVER ({self.window()} ROWS UNBOUNDED PRECEDING)"
        total_expr = f"{count_expr} OVER ({sql.window(self.partition)})"
        if self.hot:
            # Wrap the keys in a struct for a null-safe join, matching how a window partitions null keys.
            df = df.selectExpr("*", f"{sql.struct(self.keys)} AS _group")
            grouped_slices = df.filter(
                f"{NUM_SPLITS_COL} IS NOT NULL AND NOT {CARRIED_COL}"
            ).groupBy("_group", SLICE_COL)
            offsets_df = grouped_slices.agg(
                F.expr(f"{count_expr} AS _rows")
            ).selectExpr(
                "_group",
                SLICE_COL,
                f"sum(_rows) OVER (PARTITION BY _group ORDER BY {SLICE_COL}) - _rows AS _before",
                "sum(_rows) OVER (PARTITION BY _group) AS _total",
            )
            # Safe to broadcast: there is one row per slice of a hot group, bounded by the key sample size.
            df = df.join(F.broadcast(offsets_df), ["_group", SLICE_COL], "left")
            running_expr = f"coalesce(_before, 0) + {running_expr}"
            total_expr = f"coalesce(_total, {total_expr})"
        return df.selectExpr(
            *columns,
            f"{running_expr} AS {output_col}",
            *([f"{total_expr} AS {total}"] if total else []),
        )

    def rejoin(self, df: DataFrame) -> DataFrame:
        """Drop the copied rows and helper columns added by ``split``."""
        return (
            df.filter(f"NOT {CARRIED_COL}").drop(NUM_SPLITS_COL, SLICE_COL, CARRIED_COL)
            if self.hot
            else df
        )


def _rewrite_means_with_lags(
    df: DataFrame, frames: Mapping[str, TrailingAggregate], window: str
) -> tuple[dict[str, str], dict[str, str]]:
    """Return lag expressions that fetch each preceding row once, and the plain means rewritten as sums of those lags.

    A sliding frame re-aggregates all of its rows for every output row, which is several times slower. The terms
    are summed in the same order, oldest first, so the floating-point results are identical.
    """
    dtypes = dict(df.dtypes)
    mean_frames = {
        name: frame
        for name, frame in frames.items()
        if dtypes.get(frame.averaged) in ("double", "bigint", "int")
    }
    fields = {}
    reach = get_required_context(mean_frames)[0]
    for source_col in (frame.averaged for frame in mean_frames.values()):
        fields[f"sum_{source_col}"] = f"coalesce(0D + {source_col}, 0D)"
        fields[f"n_{source_col}"] = f"if({source_col} IS NULL, 0D, 1D)"
    if len(fields) * reach not in LAG_FIELD_COUNT_RANGE:
        return {}, {}
    row_struct = sql.struct(fields)
    zero_struct = sql.struct(dict.fromkeys(fields, "0D"))

    def build_mean_expr(frame: TrailingAggregate) -> str:
        offsets = range(frame.skip, frame.reach + 1)
        sum_expr = " + ".join(
            f"_ago_{offset}.sum_{frame.averaged}" for offset in reversed(offsets)
        )
        count_expr = " + ".join(
            f"_ago_{offset}.n_{frame.averaged}" for offset in offsets
        )
        return f"try_divide({sum_expr}, {count_expr})"

    lag_exprs = {
        f"_ago_{offset}": f"lag({row_struct}, {offset}, {zero_struct}) OVER ({window})"
        for offset in range(1, reach + 1)
    }
    return {"_ago_0": row_struct} | lag_exprs, {
        name: build_mean_expr(frame) for name, frame in mean_frames.items()
    }
