"""The modeling table used to train models and score fixtures."""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from matchform.features.sides import mirrored_team_rows, team_rows
from matchform.features.timeline import VENUE_PARTITION_KEYS, Timeline
from matchform.functions import sql
from matchform.functions.numeric import finite_or_null, strength_ratio
from matchform.operators.ordered import PreviousValue, TrailingAggregate
from matchform.schema import (
    METRICS,
    SIDE_COLUMNS,
    WINDOW_SIZES,
    feature_columns,
    infer_window_sizes,
)

PAIRINGS = {"match": team_rows, "mirror": mirrored_team_rows}

# Input columns and window size for the rolling means behind the efficiency features, across both venues.
EFFICIENCY_INPUTS = ("goals", "xg", "opponent_goals", "opponent_xg")
EFFICIENCY_WINDOW = 4

_EFFICIENCY_EXPRS = {
    "offensive_efficiency": finite_or_null("try_divide(mean_goals, mean_xg)"),
    "defensive_efficiency": finite_or_null(
        "try_divide(mean_opponent_goals, mean_opponent_xg)"
    ),
    "xg_overperformance": "mean_goals - mean_xg",
}

_RELATIVE_STRENGTH_EXPRS = {
    f"relative_{metric}": strength_ratio(metric, f"opponent_{metric}")
    for metric in METRICS
}

EFFICIENCY_PROJECTION = tuple(sql.alias_exprs(_EFFICIENCY_EXPRS))
RELATIVE_STRENGTH_PROJECTION = tuple(sql.alias_exprs(_RELATIVE_STRENGTH_EXPRS))


def get_form_inputs(
    window_sizes: Sequence[int], metrics: Sequence[str] = METRICS
) -> dict[str, tuple[str, int]]:
    """Map each form column to its source column in the team rows and its window size."""
    return {
        f"rolling_{metric}{suffix}_{size}": (f"{prefix}{metric}", size)
        for size in window_sizes
        for metric in metrics
        for prefix, suffix in (("", ""), ("opponent_", "_conceded"))
    }


def build_venue_form_aggregates(
    window_sizes: Sequence[int] = WINDOW_SIZES, metrics: Sequence[str] = METRICS
) -> dict[str, TrailingAggregate]:
    """Build the ``rolling_`` aggregates: a team's means for and against over its latest matches at the same venue.

    Windows include the current match, span seasons and may be partial. Nulls count toward the window size
    but are excluded from the mean.
    """
    inputs = get_form_inputs(window_sizes, metrics)
    return {
        name: TrailingAggregate(f"avg({source})", size, lane=VENUE_PARTITION_KEYS)
        for name, (source, size) in inputs.items()
    }


def modeling_table(
    matches_df: DataFrame,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    pairing: str = "match",
    lagged: bool = False,
) -> DataFrame:
    """Build one row per match and side with gameweek, venue form, strength ratios, efficiency and two targets.

    The features include the current match and therefore leak the label. Set ``lagged`` to get the output of
    ``lag_features`` instead, without a second shuffle. ``pairing`` must be a key of ``PAIRINGS``.
    """
    if pairing not in PAIRINGS:
        raise ValueError(f"pairing must be one of {sorted(PAIRINGS)}, not {pairing!r}")
    return build_modeling_rows(PAIRINGS[pairing](matches_df), window_sizes, lagged)


def build_modeling_rows(
    sides_df: DataFrame,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    lagged: bool = False,
) -> DataFrame:
    """Build the modeling table from team rows, preserving an existing ``gameweek`` column."""
    return _build_feature_timeline(sides_df, window_sizes, lagged).select(
        *_build_modeling_projection(window_sizes, lagged)
    )


def build_current_and_lagged_tables(
    matches_df: DataFrame, window_sizes: Sequence[int] = WINDOW_SIZES
) -> tuple[DataFrame, DataFrame]:
    """Return the modeling table and its lagged version, unmaterialized so callers can persist each only as needed."""
    timeline = _build_feature_timeline(
        team_rows(matches_df), window_sizes, with_previous=True
    )
    return timeline.select(
        *_build_modeling_projection(window_sizes, False)
    ), timeline.select(*_build_modeling_projection(window_sizes, True))


def lag_features(modeling_df: DataFrame) -> DataFrame:
    """Replace each row's features with those of the team's previous match at the same venue.

    Only these values are available at prediction time. Identifiers, gameweek and targets are unchanged.
    A team's first row at a venue has null features.
    """
    lag_aggs, projection = _build_lag_exprs(modeling_df)
    return Timeline.of(modeling_df, lag_aggs).select(*projection)


def unpivot_by_window_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the form columns to one row per input row and ``window_size``, dropping their size suffix."""
    base_names = dict.fromkeys(
        re.sub(r"(rolling_.+)_\d+$", r"\1", name) for name in df.columns
    )
    form_cols = [name for name in base_names if name not in df.columns]
    unpivot_expr = sql.explode_records(
        {"window_size": str(size), **{name: f"{name}_{size}" for name in form_cols}}
        for size in infer_window_sizes(df)
    )
    non_key_cols = [name for name in base_names if name not in keys]
    return df.selectExpr("*", unpivot_expr).selectExpr(
        *keys, "window_size", *non_key_cols
    )


def _build_feature_timeline(
    sides_df: DataFrame, window_sizes: Sequence[int], with_previous: bool
) -> Timeline:
    """Build the feature timeline. Lagged form uses windows ending one match earlier, so only narrow team rows are shuffled."""
    mean_aggs = {
        f"mean_{name}": TrailingAggregate(f"avg({name})", EFFICIENCY_WINDOW)
        for name in EFFICIENCY_INPUTS
    }
    form_aggs = build_venue_form_aggregates(window_sizes)
    add_gameweek = "gameweek" not in sides_df.columns
    if not with_previous:
        return Timeline.of(sides_df, mean_aggs | form_aggs, add_gameweek)
    lag_aggs = {name: replace(agg, skip=1) for name, agg in form_aggs.items()}
    lag_aggs |= {
        name: PreviousValue(expr, lane=VENUE_PARTITION_KEYS)
        for name, expr in (_RELATIVE_STRENGTH_EXPRS | _EFFICIENCY_EXPRS).items()
    }
    return Timeline.of(
        sides_df,
        mean_aggs,
        add_gameweek,
        form_aggs | {f"previous_{name}": agg for name, agg in lag_aggs.items()},
    )


def _build_modeling_projection(window_sizes: Sequence[int], lagged: bool) -> list[str]:
    feature_exprs = (
        {name: name for name in get_form_inputs(window_sizes)}
        | _RELATIVE_STRENGTH_EXPRS
        | _EFFICIENCY_EXPRS
    )
    if lagged:
        feature_exprs = {name: f"previous_{name}" for name in feature_exprs}
    return [
        *SIDE_COLUMNS,
        "opponent",
        "gameweek",
        *sql.alias_exprs(feature_exprs),
        "xg AS target_xg",
        "np_xg AS target_np_xg",
    ]


def _build_lag_exprs(
    modeling_df: DataFrame,
) -> tuple[dict[str, TrailingAggregate], list[str]]:
    """Return the aggregate that fetches the previous row's features and the projection that substitutes them."""
    cols_to_lag = [name for name in feature_columns(modeling_df) if name != "gameweek"]
    lag_agg = PreviousValue(sql.struct(cols_to_lag), lane=VENUE_PARTITION_KEYS)
    return {"previous": lag_agg}, [
        f"previous.{name}" if name in cols_to_lag else name
        for name in modeling_df.columns
    ]
