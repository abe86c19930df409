"""Jobs that load CSV exports and historical polls, and build the tables derived only from match data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.concurrency import run_concurrently
from matchform.functions.numeric import nullify_non_finite
from matchform.ingest.cleaning import clean_matches
from matchform.ingest.feed import DELIVERY_COLUMNS, drop_null_extra_columns
from matchform.ingest.store import AUDIT_COLUMNS, imports_to_store_rows
from matchform.ingest.versions import build_version_history
from matchform.operators.bloom import bloom_anti_join
from matchform.schema import MATCH_COLUMNS
from matchform.sources.csv_extras import with_extra_columns
from matchform.sources.match_csv import (
    extract_headers,
    deduplicate_exports,
    parse_lines,
)
from matchform.sources.scratch import materialize
from matchform.sources.undeclared_csv import infer_and_load
from matchform.workspace import Workspace


def load_csv_lines(
    workspace: Workspace, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed rows and quarantine invalid ones with their raw text. Return both, as read back."""
    return _write_valid_and_rejected_lines(workspace, materialize(parse_lines(lines)))


def append_csv_lines(
    workspace: Workspace, lines: DataFrame, widen: bool = False
) -> int:
    """Append exported matches that are not yet stored and return the count. Existing rows and files are not modified.

    New rows populate the store's existing extra columns; with ``widen``, their other columns are added to the schema.
    Types are inferred only from the lines being stored, so a malformed line cannot turn a numeric column into a
    string. If a value does not fit an existing column's type, the load is rejected and no match is appended. All
    lines are also written as in ``load_csv_lines``.
    """
    table = workspace.store.table
    parsed = materialize(parse_lines(lines))
    _write_valid_and_rejected_lines(workspace, parsed)
    matches = deduplicate_exports(parsed.filter("status = 'ok'"), "file_name", "line")
    stored_types = {}
    if table.exists():
        stored = table.read()
        matches = bloom_anti_join(matches, stored, "game_id")
        stored_types = dict(stored.dtypes)
    reserved_cols = (*DELIVERY_COLUMNS, *AUDIT_COLUMNS)
    with_extras = with_extra_columns(
        materialize(matches), extract_headers(lines), stored_types, reserved_cols, widen
    )
    return table.append(imports_to_store_rows(with_extras))


def _write_valid_and_rejected_lines(
    workspace: Workspace, parsed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    valid_df, rejected_df = run_concurrently(
        workspace.spark,
        lambda: workspace.table("csv_matches").replace(
            parsed.filter("status = 'ok'").drop("line")
        ),
        lambda: workspace.table("csv_bad_lines").replace(
            parsed.filter("status != 'ok'").drop(*MATCH_COLUMNS)
        ),
    )
    return valid_df, rejected_df


def load_csv_with_inferred_schema(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Write CSV lines to one table with an inferred schema and quarantine skipped lines. Return the schema report."""
    inferred = infer_and_load(lines)
    schema_report, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.report("csv_schema").replace(inferred.columns),
        lambda: workspace.table("csv_rows").replace(inferred.rows),
        lambda: workspace.table("csv_skipped_lines").replace(inferred.skipped),
    )
    return schema_report


def backfill_by_year(workspace: Workspace, feed: DataFrame) -> dict[int, list[str]]:
    """Append the feed's new matches in batches of one calendar year of polls, evolving the schema with each batch.

    Return the store's extra columns after each year.
    """
    years = feed.select(F.year("fetched_at")).distinct()
    extra_cols_by_year = {}
    for (year,) in sorted(years.collect()):
        polls = feed.filter(
            f"fetched_at >= TIMESTAMP_NTZ '{year:04d}' AND fetched_at < TIMESTAMP_NTZ '{year + 1:04d}'"
        )
        workspace.store.catch_up(
            nullify_non_finite(drop_null_extra_columns(polls)), widen=True
        )
        extra_cols_by_year[year] = workspace.store.extra_columns()
    return extra_cols_by_year


def write_version_history(workspace: Workspace, feed: DataFrame) -> DataFrame:
    """Write the version history of every match in the feed and return it as read back."""
    history, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.table("match_versions", dated_by="valid_from").replace(
            build_version_history(feed)
        ),
        lambda: workspace.store.set_aside(feed),
    )
    return history


def write_clean_matches(workspace: Workspace, matches: DataFrame) -> DataFrame:
    """Write the clean matches, team name mapping and dropped duplicates. Return every match with its outcome."""
    result = clean_matches(matches)
    run_concurrently(
        workspace.spark,
        lambda: workspace.table("clean/matches", dated_by="date").replace(result.kept),
        lambda: workspace.table("clean/respellings").replace(result.respellings),
        lambda: workspace.table("clean/dropped_matches").replace(result.dropped),
    )
    return result.matches
