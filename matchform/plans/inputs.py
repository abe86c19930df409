"""Shared inputs for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform.features.modeling import modeling_table
from matchform.features.sides import team_rows
from matchform.functions.dates import season_label
from matchform.ingest.feed import accepted, extra_columns, get_latest_versions
from matchform.jobs.loading import load_csv_lines
from matchform.schema import MATCH_COLUMNS
from matchform.session import configure_for_wide_tables
from matchform.sources.landed import MATCH_CSV_LINES, MATCH_FEED, STORED_MATCHES
from matchform.sources.match_csv import deduplicate_exports
from matchform.sources.scratch import freeing_disk, materialize
from matchform.workspace import Workspace

# Default run date, which queries treat as the current date.
RUN_DATE = date(2025, 3, 15)


def load_stored_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored matches as one row per team and match."""
    return team_rows(STORED_MATCHES.read(spark, data_dir))


def materialize_modeling_table(
    spark: SparkSession, data_dir: str, lagged: bool = False
) -> DataFrame:
    """Build the modeling table from the stored matches and materialize it for queries that read it repeatedly."""
    configure_for_wide_tables(spark)
    return materialize(
        modeling_table(STORED_MATCHES.read(spark, data_dir), lagged=lagged)
    )


def build_modeling_from_csv_lines(workspace: Workspace, data_dir: str) -> DataFrame:
    """Build the modeling table from the landed CSV exports, quarantining invalid lines in the workspace."""
    configure_for_wide_tables(workspace.spark)
    valid_df, _ = load_csv_lines(
        workspace, MATCH_CSV_LINES.read(workspace.spark, data_dir)
    )
    return modeling_table(materialize(deduplicate_exports(valid_df)))


def build_modeling_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modeling table from the feed's latest match versions, adding fetch time, extra columns and season."""
    configure_for_wide_tables(spark)
    feed_df = MATCH_FEED.read(spark, data_dir)
    extra_cols = extra_columns(feed_df)
    latest_df = materialize(get_latest_versions(accepted(feed_df, extra_cols)))
    attributes_df = latest_df.selectExpr(
        "game_id", "fetched_at", *extra_cols, f"{season_label('date')} AS season"
    )
    return modeling_table(latest_df.select(*MATCH_COLUMNS)).join(
        attributes_df, "game_id"
    )


def create_workspace_with_matches(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace with its match table seeded from the stored matches."""
    workspace = Workspace.temporary(spark)
    workspace.store.import_matches(STORED_MATCHES.read(spark, data_dir))
    return workspace


def create_workspace_with_features(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a temporary workspace containing the modeling table built from the stored matches."""
    configure_for_wide_tables(spark)
    workspace = Workspace.temporary(spark)
    with freeing_disk(spark):
        workspace.modeling.replace(modeling_table(STORED_MATCHES.read(spark, data_dir)))
    return workspace
