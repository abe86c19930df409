"""Optional features that are not included in the modeling table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.features.modeling import build_venue_form_aggregates
from matchform.features.timeline import Timeline
from matchform.functions import sql
from matchform.functions.numeric import strength_ratio
from matchform.operators.ordered import TrailingAggregate
from matchform.schema import METRICS, SIDE_COLUMNS, WINDOW_SIZES, xg_columns

OPPONENT_STRENGTH_WINDOW = 5
INTERACTION_WINDOW = 4


def compute_venue_form(
    sides_df: DataFrame,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Return each team row's identifiers and venue form for the given window sizes and metrics."""
    form_aggs = build_venue_form_aggregates(window_sizes, metrics)
    return Timeline.of(sides_df, form_aggs).select(*SIDE_COLUMNS, *form_aggs)


def split_by_venue(df: DataFrame) -> DataFrame:
    """Split each ``rolling_`` column into ``home_`` and ``away_`` columns, each null on the other venue's rows."""
    projection = []
    for name in df.columns:
        venue_exprs = [
            f"if(is_home, {name}, NULL) AS home_{name}",
            f"if(is_home, NULL, {name}) AS away_{name}",
        ]
        projection += venue_exprs if name.startswith("rolling_") else [name]
    return df.selectExpr(*projection)


def compute_overall_xg_form(
    sides_df: DataFrame, window_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Compute each team's rolling mean xG across both home and away matches."""
    form_aggs = {
        f"team_rolling_xg_{size}": TrailingAggregate("avg(xg)", size)
        for size in window_sizes
    }
    return Timeline.of(sides_df, form_aggs).select(*SIDE_COLUMNS, "xg", *form_aggs)


def compute_opponent_strength(
    sides_df: DataFrame, window_size: int = OPPONENT_STRENGTH_WINDOW
) -> DataFrame:
    """Compute opponent-to-team strength ratios for each match, and their rolling means per team."""
    ratio_exprs = {
        f"opponent_relative_{metric}": strength_ratio(f"opponent_{metric}", metric)
        for metric in METRICS
    }
    ratios_df = sides_df.selectExpr(
        *SIDE_COLUMNS, "opponent", *sql.alias_exprs(ratio_exprs)
    )
    mean_aggs = {
        f"{name}_rolling_{window_size}": TrailingAggregate(f"avg({name})", window_size)
        for name in ratio_exprs
    }
    return Timeline.of(ratios_df, mean_aggs).select(*ratios_df.columns, *mean_aggs)


def with_log_xg(modeling_df: DataFrame) -> DataFrame:
    """Add ``<column>_log``, the ``log1p`` of each xG column. Values of -1 or less produce null."""
    return modeling_df.selectExpr(
        "*", *(f"log1p({name}) AS {name}_log" for name in xg_columns(modeling_df))
    )


def compute_form_interactions(
    sides_df: DataFrame, window_size: int = INTERACTION_WINDOW
) -> DataFrame:
    """Return one row per match with home and away xG form, their product and their difference (home minus away)."""
    form_col = f"rolling_xg_{window_size}"
    side_struct = F.struct("team", form_col)
    return (
        compute_venue_form(sides_df, [window_size], ["xg"])
        .groupBy("game_id", "league", "date")
        .agg(
            F.max_by(side_struct, "is_home").alias("home"),
            F.min_by(side_struct, "is_home").alias("away"),
        )
        .selectExpr(
            "game_id",
            "league",
            "date",
            "home.team AS home_team",
            "away.team AS away_team",
            f"home.{form_col} AS home_{form_col}",
            f"away.{form_col} AS away_{form_col}",
            f"home.{form_col} * away.{form_col} AS home_away_xg_interaction",
            f"home.{form_col} - away.{form_col} AS xg_dominance",
        )
    )
