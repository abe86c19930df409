"""Queries that load, export and audit matches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.functions.dates import season_label, get_season_year
from matchform.ingest import audit
from matchform.ingest.feed import (
    accepted,
    extra_columns,
    filter_by_season_range,
    rejected,
    find_new_matches,
    union_new_deliveries,
)
from matchform.ingest.versions import get_snapshot_as_of
from matchform.jobs.loading import (
    append_csv_lines,
    backfill_by_year,
    load_csv_lines,
    load_csv_with_inferred_schema,
    write_clean_matches,
    write_version_history,
)
from matchform.plans.inputs import RUN_DATE, create_workspace_with_matches
from matchform.schema import MATCH_COLUMNS, REQUIRED_COLUMNS
from matchform.sources.landed import MATCH_CSV_LINES, MATCH_FEED, STORED_MATCHES
from matchform.sources.scratch import create_small_df
from matchform.workspace import Workspace

SCHEDULE = (date(2023, 9, 1), date(2024, 4, 1), date(2024, 11, 2), RUN_DATE)


def backfill_seasons(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill all completed seasons from the feed and return one row per match with its season."""
    store = Workspace.temporary(spark).store
    store.backfill(MATCH_FEED.read(spark, data_dir), run_date)
    return store.matches().selectExpr("*", f"{season_label('date')} AS season")


def ingest_incremental(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the current season's new matches and return all stored matches with an ``is_new`` flag."""
    store = create_workspace_with_matches(spark, data_dir).store
    store.update(MATCH_FEED.read(spark, data_dir), run_date)
    return store.table.read().selectExpr(
        *MATCH_COLUMNS, "origin = 'inserted' AS is_new"
    )


def ingest_scheduled_runs(
    spark: SparkSession, data_dir: str, schedule: Sequence[date] = SCHEDULE
) -> DataFrame:
    """Run each scheduled ingest, starting from an empty table, and return the matches with the ``run_no`` that wrote them."""
    store = Workspace.temporary(spark).store
    feed_df = MATCH_FEED.read(spark, data_dir)
    for run_date in schedule:
        store.ingest(feed_df, run_date)
    run_no_expr = (
        f"int(array_position({sql.array(map(sql.timestamp, schedule))}, run_at))"
    )
    return store.table.read().selectExpr(*MATCH_COLUMNS, f"{run_no_expr} AS run_no")


def upsert_corrections(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the provider's latest versions and return the stored matches with each row's ``merge_action``."""
    store = create_workspace_with_matches(spark, data_dir).store
    store.upsert(MATCH_FEED.read(spark, data_dir), run_date)
    return store.table.read().selectExpr(
        *MATCH_COLUMNS, "if(origin = 'imported', 'unchanged', origin) AS merge_action"
    )


def append_matches(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Union the stored matches with the raw deliveries of the current season's new matches, merging their schemas."""
    stored_df = STORED_MATCHES.read(spark, data_dir)
    feed_df = MATCH_FEED.read(spark, data_dir)
    combined_df = union_new_deliveries(stored_df, feed_df, get_season_year(run_date))
    return (
        Workspace.temporary(spark).table("matches_and_deliveries").replace(combined_df)
    )


def evolve_match_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in yearly batches with schema evolution, tagging rows with their batch and its cumulative extra column count."""
    workspace = create_workspace_with_matches(spark, data_dir)
    feed_df = MATCH_FEED.read_as_landed(spark, data_dir)
    column_counts = [
        (year, len(extra_cols))
        for year, extra_cols in backfill_by_year(workspace, feed_df).items()
    ]
    column_counts = create_small_df(
        spark, column_counts, "batch_year INT, n_extra_columns INT"
    )
    stored_df = workspace.store.table.read().unionByName(
        feed_df.limit(0), allowMissingColumns=True
    )
    enriched_df = stored_df.withColumn("batch_year", F.year("fetched_at")).join(
        F.broadcast(column_counts), "batch_year", "left"
    )
    extra_cols = map(sql.quoted, extra_columns(feed_df))
    return enriched_df.selectExpr(
        *MATCH_COLUMNS,
        *extra_cols,
        "batch_year",
        "coalesce(n_extra_columns, 0) AS n_extra_columns",
    )


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each match in the feed with its validity interval."""
    return write_version_history(
        Workspace.temporary(spark), MATCH_FEED.read(spark, data_dir)
    )


def matches_as_known(
    spark: SparkSession, data_dir: str, as_of: date = SCHEDULE[-2]
) -> DataFrame:
    """Return a point-in-time snapshot of the provider's matches, by default as of the second-to-last scheduled run."""
    return get_snapshot_as_of(match_version_history(spark, data_dir), as_of)


def new_matches(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Dry-run the incremental load: return the matches it would append, each with its source delivery."""
    season = get_season_year(run_date)
    deliveries_df = filter_by_season_range(
        accepted(MATCH_FEED.read(spark, data_dir)), season, season
    )
    return find_new_matches(deliveries_df, STORED_MATCHES.read(spark, data_dir), season)


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated deliveries that fail validation, with their missing fields."""
    columns = ("delivery_id", "fetched_at", *REQUIRED_COLUMNS, "missing_fields")
    return rejected(MATCH_FEED.read(spark, data_dir)).select(*columns).distinct()


def load_match_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data line of the CSV exports with its status, plus typed values where the status is ``ok``."""
    valid_df, invalid_df = load_csv_lines(
        Workspace.temporary(spark), MATCH_CSV_LINES.read(spark, data_dir)
    )
    lines_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return lines_df.select("line_id", "file_name", "line_no", "status", *MATCH_COLUMNS)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV export column's type from its values, both per file and across all files."""
    return load_csv_with_inferred_schema(
        Workspace.temporary(spark), MATCH_CSV_LINES.read(spark, data_dir)
    )


def append_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CSV exports to the match store, adding their extra columns with inferred types, and return all matches."""
    workspace = create_workspace_with_matches(spark, data_dir)
    append_csv_lines(workspace, MATCH_CSV_LINES.read(spark, data_dir), widen=True)
    return workspace.store.table.read().select(
        *MATCH_COLUMNS, *map(sql.quoted, workspace.store.extra_columns())
    )


def export_matches_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored matches to CSV and read them back."""
    return (
        Workspace.temporary(spark)
        .export("matches")
        .replace(STORED_MATCHES.read(spark, data_dir))
    )


def clean_match_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored match with canonical team names and the game id retained in the cleaned table."""
    cleaned_df = write_clean_matches(
        Workspace.temporary(spark), STORED_MATCHES.read(spark, data_dir)
    )
    return cleaned_df.select(*REQUIRED_COLUMNS, "is_respelt", "kept_game_id")


def season_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize the match store's coverage per league and season."""
    return audit.summarize_season_coverage(
        STORED_MATCHES.read(spark, data_dir), run_date
    )


def missed_matches(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return matches from completed seasons that are in the feed but missing from the store."""
    return audit.find_missing_matches(
        MATCH_FEED.read(spark, data_dir), STORED_MATCHES.read(spark, data_dir), run_date
    )


def stale_stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored metric values that the provider has since corrected."""
    return audit.find_stale_values(
        MATCH_FEED.read(spark, data_dir), STORED_MATCHES.read(spark, data_dir)
    )
