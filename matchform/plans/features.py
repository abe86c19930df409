"""Feature engineering queries. Wide results are unpivoted to one row per key and ``window_size``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform.concurrency import run_concurrently
from matchform.features import extras, modeling
from matchform.features.modeling import unpivot_by_window_size
from matchform.features.refresh import refresh_modeling_table, write_modeling_table
from matchform.features.sides import summarize_mirror_pairing_errors, team_rows
from matchform.features.timeline import summarize_match_weeks, with_gameweek
from matchform.jobs.checks import check_quality
from matchform.plans.inputs import (
    RUN_DATE,
    build_modeling_from_csv_lines,
    load_stored_sides,
    create_workspace_with_features,
)
from matchform.schema import METRICS, SIDE_COLUMNS, SIDE_KEY
from matchform.sources.landed import MATCH_FEED, STORED_MATCHES
from matchform.sources.scratch import freeing_disk
from matchform.workspace import Workspace

# Rolling window sizes in matches: short-term form, one season at a venue, and two seasons at a venue.
LONG_WINDOWS = (3, 19, 38)


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and match, with the opponent's metrics and the league's gameweek."""
    sides_df = team_rows(with_gameweek(STORED_MATCHES.read(spark, data_dir)))
    return sides_df.select(
        *SIDE_COLUMNS,
        "opponent",
        "gameweek",
        *METRICS,
        *(f"opponent_{metric}" for metric in METRICS),
    )


def league_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar week and match count for each league and gameweek."""
    return summarize_match_weeks(STORED_MATCHES.read(spark, data_dir))


def modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling table in wide format (67 columns) without writing it or running quality checks."""
    return modeling.modeling_table(STORED_MATCHES.read(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job: write the modeling table, run quality checks, and return the table."""
    workspace = create_workspace_with_features(spark, data_dir)
    check_quality(workspace)
    return unpivot_by_window_size(workspace.modeling.read(), SIDE_KEY)


def build_features_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling table using the legacy positional pairing of opponents."""
    return unpivot_by_window_size(
        modeling.modeling_table(STORED_MATCHES.read(spark, data_dir), pairing="mirror"),
        SIDE_KEY,
    )


def pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the legacy positional pairing picks the wrong opponent, per league and season."""
    return summarize_mirror_pairing_errors(STORED_MATCHES.read(spark, data_dir))


def lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling table with features lagged to the team's previous match at the same venue."""
    return unpivot_by_window_size(
        modeling.modeling_table(STORED_MATCHES.read(spark, data_dir), lagged=True),
        SIDE_KEY,
    )


def process_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling table from the CSV exports, write it as CSV, and read it back."""
    workspace = Workspace.temporary(spark)
    return unpivot_by_window_size(
        workspace.export("modeling").replace(
            build_modeling_from_csv_lines(workspace, data_dir)
        ),
        SIDE_KEY,
    )


def refresh_features_incremental(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the modeling table rows inserted or updated by an incremental match load."""
    workspace = Workspace.temporary(spark, incremental=True)
    stored_df = STORED_MATCHES.read(spark, data_dir)

    def ingest_matches() -> None:
        workspace.store.import_matches(stored_df)
        workspace.store.update(MATCH_FEED.read(spark, data_dir), run_date)

    run_concurrently(
        spark,
        ingest_matches,
        lambda: write_modeling_table(workspace.modeling, stored_df),
    )
    return unpivot_by_window_size(
        refresh_modeling_table(workspace.modeling, workspace.store.matches()), SIDE_KEY
    )


def propagate_corrections(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the provider's corrections and return the full refreshed modeling table with each row's ``merge_action``."""
    workspace = Workspace.temporary(spark, incremental=True)
    stored_df = STORED_MATCHES.read(spark, data_dir)

    def apply_corrections() -> None:
        workspace.store.import_matches(stored_df)
        workspace.store.upsert(MATCH_FEED.read(spark, data_dir), run_date)

    with freeing_disk(spark):
        run_concurrently(
            spark,
            apply_corrections,
            lambda: write_modeling_table(workspace.modeling, stored_df),
        )
    actions_df = refresh_modeling_table(
        workspace.modeling, workspace.store.matches()
    ).select(*SIDE_KEY, "merge_action")
    result_df = (
        workspace.modeling.read()
        .join(actions_df, list(SIDE_KEY), "left")
        .fillna({"merge_action": "unchanged"})
    )
    return unpivot_by_window_size(result_df, SIDE_KEY)


def venue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue form split into separate home and away columns."""
    return extras.split_by_venue(
        unpivot_by_window_size(
            extras.compute_venue_form(load_stored_sides(spark, data_dir)), SIDE_KEY
        )
    )


def venue_form_custom_windows(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = LONG_WINDOWS
) -> DataFrame:
    """Compute venue form, for and against, over the given window sizes."""
    return extras.compute_venue_form(load_stored_sides(spark, data_dir), windows)


def team_rolling_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling xG across home and away matches combined."""
    return extras.compute_overall_xg_form(load_stored_sides(spark, data_dir))


def opponent_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent strength ratios for each match and over the team's last five matches."""
    return extras.compute_opponent_strength(load_stored_sides(spark, data_dir))


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform every xG column of the modeling table."""
    log_df = extras.with_log_xg(modeling_table(spark, data_dir))
    return log_df.selectExpr(
        *SIDE_COLUMNS, *(name for name in log_df.columns if name.endswith("_log"))
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product and difference of the two teams' xG form in each match."""
    return extras.compute_form_interactions(load_stored_sides(spark, data_dir))
