"""Schemas of the raw input tables and column names of the derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Metrics recorded for each side of a match: expected goals, non-penalty expected goals, goals,
# passes allowed per defensive action, and passes completed near the opponent's goal.
METRICS = ("xg", "np_xg", "goals", "ppda", "deep_completions")

# Rolling window sizes, in matches, for the form averages.
WINDOW_SIZES = (4, 5, 6, 7, 8)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_MATCH_TYPES = {
    "game_id": LongType(),
    "league": StringType(),
    "date": TimestampNTZType(),
    "home_team": StringType(),
    "away_team": StringType(),
    "home_goals": LongType(),
    "away_goals": LongType(),
    "home_xg": DoubleType(),
    "away_xg": DoubleType(),
    "home_np_xg": DoubleType(),
    "away_np_xg": DoubleType(),
    "home_ppda": DoubleType(),
    "away_ppda": DoubleType(),
    "home_deep_completions": LongType(),
    "away_deep_completions": LongType(),
}

MATCH_SCHEMA = _build_schema(**_MATCH_TYPES)

FEED_SCHEMA = _build_schema(
    delivery_id=LongType(),
    fetched_at=TimestampNTZType(),
    **_MATCH_TYPES,
    home_shots=LongType(),
    away_shots=LongType(),
    attendance=LongType(),
    home_possession=DoubleType(),
    remarks=StringType(),
)

FIXTURE_SCHEMA = _build_schema(
    fixture_id=LongType(),
    league=StringType(),
    home_team=StringType(),
    away_team=StringType(),
    match_date=TimestampNTZType(),
    requested_at=TimestampNTZType(),
)

CSV_LINE_SCHEMA = _build_schema(
    line_id=LongType(), file_name=StringType(), line_no=LongType(), line=StringType()
)

MATCH_COLUMNS = tuple(_MATCH_TYPES)
REQUIRED_COLUMNS = ("game_id", "league", "date", "home_team", "away_team")
METRIC_COLUMNS = tuple(name for name in MATCH_COLUMNS if name not in REQUIRED_COLUMNS)

LEAGUE_KEY = ("league",)
TEAM_KEY = ("league", "team")
TEAM_VENUE_KEY = ("league", "team", "is_home")
SIDE_KEY = ("game_id", "is_home")
SIDE_COLUMNS = ("game_id", "is_home", "league", "team", "date")

# Sort order of a team's rows. The last key puts the home row first when a team is listed on both sides.
PLAYING_ORDER = ("date", "game_id", "NOT is_home")

LABEL = "target_xg"


def infer_window_sizes(df: DataFrame) -> list[int]:
    """Infer the rolling window sizes from the names of the ``rolling_xg_`` columns."""
    suffixes = (name.removeprefix("rolling_xg_") for name in df.columns)
    return [int(suffix) for suffix in suffixes if suffix.isdigit()]


def measure_columns(modeling: DataFrame) -> list[str]:
    """Return the measure columns: all numeric columns except ``game_id``."""
    return [
        f.name
        for f in modeling.schema
        if isinstance(f.dataType, NumericType) and f.name != "game_id"
    ]


def feature_columns(modeling: DataFrame) -> list[str]:
    """Return the feature columns: all measures that are not targets."""
    return [
        name for name in measure_columns(modeling) if not name.startswith("target_")
    ]


def require_target(modeling: DataFrame, label: str) -> None:
    """Raise a ``ValueError`` listing the available targets if ``label`` is not a target column."""
    targets = [name for name in measure_columns(modeling) if name.startswith("target_")]
    if label not in targets:
        raise ValueError(
            f"The modeling table has no target {label!r}; its targets are {targets}"
        )


def xg_columns(modeling: DataFrame) -> list[str]:
    """Return the measure columns based on expected goals, including targets."""
    return [name for name in measure_columns(modeling) if "xg" in name.lower()]
