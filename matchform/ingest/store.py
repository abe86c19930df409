"""The match table and its load modes: import, backfill, incremental append and upsert."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform.concurrency import run_concurrently
from matchform.functions import sql
from matchform.functions.dates import get_season_year, season_start_year
from matchform.ingest.feed import (
    DELIVERY_COLUMNS,
    FIRST_SEASON,
    FETCHED_IN_SEASON_EXPR,
    accepted,
    extra_columns,
    filter_by_season_range,
    get_latest_versions,
    rejected,
    find_new_matches,
)
from matchform.schema import MATCH_COLUMNS
from matchform.sources.scratch import materialize
from matchform.sources.splits import partition_by_season
from matchform.sources.table import Table

AUDIT_COLUMNS = ("origin", "run_at")


def deliveries_to_store_rows(
    deliveries: DataFrame, origin_expr: str, run_at: date | None = None
) -> DataFrame:
    """Convert deliveries to match table rows by adding the audit columns. ``origin_expr`` is a SQL expression."""
    run_at_expr = sql.timestamp(run_at) if run_at else "CAST(NULL AS TIMESTAMP_NTZ)"
    return deliveries.selectExpr(
        "*", f"{origin_expr} AS origin", f"{run_at_expr} AS run_at"
    )


def imports_to_store_rows(matches: DataFrame) -> DataFrame:
    """Convert imported matches to match table rows with null delivery metadata."""
    null_delivery_cols = [
        "CAST(NULL AS BIGINT) AS delivery_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS fetched_at",
    ]
    return deliveries_to_store_rows(
        matches.selectExpr("*", *null_delivery_cols), "'imported'"
    )


class MatchStore:
    """A table with one row per match, partitioned by season, plus a quarantine table for rejected deliveries.

    Each row also records its lineage: the ``delivery_id`` and ``fetched_at`` of its delivery, the ``run_at`` of
    the run that wrote it, and its ``origin``, which is ``imported``, ``inserted``, ``updated`` or ``streamed``.
    An interrupted write leaves the table unchanged.

    Loading with ``widen`` evolves the schema to include the provider's extra columns. They are null in existing
    rows and are populated by every subsequent load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = Table(
            spark, f"{folder}/matches", partition_by_season("date"), evolving=True
        )
        self.rejected = Table(
            spark,
            f"{folder}/rejected_deliveries",
            partition_by_season("fetched_at"),
            evolving=True,
        )

    def matches(self) -> DataFrame:
        """Return the stored matches with only the match columns."""
        return self.table.read().select(*MATCH_COLUMNS)

    def extra_columns(self) -> list[str]:
        """Return the provider's extra columns that have been added to the table schema."""
        columns = self.table.columns() if self.table.exists() else []
        return [
            name for name in columns if name not in (*DELIVERY_COLUMNS, *AUDIT_COLUMNS)
        ]

    def taken_columns(self, feed: DataFrame, widen: bool = False) -> list[str]:
        """Return the feed's extra columns to load: those already in the table, or all of them if ``widen`` is set."""
        stored_cols = {name.lower() for name in self.extra_columns()}
        extra_cols = [
            name for name in extra_columns(feed) if widen or name.lower() in stored_cols
        ]
        if conflicting_cols := [
            name for name in extra_cols if name.lower() in AUDIT_COLUMNS
        ]:
            raise ValueError(
                f"The feed's columns {conflicting_cols} have names that the match table uses itself"
            )
        return extra_cols

    def accepted(self, feed: DataFrame, widen: bool = False) -> DataFrame:
        """Return the complete deliveries, including the extra columns selected by ``taken_columns``."""
        return accepted(feed, self.taken_columns(feed, widen))

    def import_matches(self, matches: DataFrame) -> None:
        """Overwrite the table with matches from an external source."""
        self.table.replace(imports_to_store_rows(matches.select(*MATCH_COLUMNS)))

    def ingest(self, feed: DataFrame, run_at: date, widen: bool = False) -> None:
        """Run a scheduled load of rows fetched before ``run_at``: update the table, or backfill it if it is missing."""
        landed = feed.filter(f"fetched_at < {sql.timestamp(run_at)}")
        if self.table.exists():
            self.update(landed, run_at, widen)
        else:
            self.backfill(landed, run_at, widen=widen)

    def backfill(
        self,
        feed: DataFrame,
        run_at: date,
        first_season: int = FIRST_SEASON,
        widen: bool = False,
    ) -> None:
        """Overwrite the table with the latest version of every match in the seasons completed before ``run_at``."""
        historical = get_latest_versions(
            filter_by_season_range(
                self.accepted(feed, widen), first_season, get_season_year(run_at) - 1
            )
        )
        self._load(
            feed,
            lambda: self.table.replace(
                deliveries_to_store_rows(historical, "'inserted'", run_at)
            ),
        )

    def update(self, feed: DataFrame, run_at: date, widen: bool = False) -> None:
        """Append the current season's new matches. Existing rows are never modified, even if the feed has changed."""
        season = get_season_year(run_at)
        current = filter_by_season_range(self.accepted(feed, widen), season, season)
        self._load(feed, lambda: self._append_unseen(current, season, run_at))

    def catch_up(self, polls: DataFrame, widen: bool = False) -> None:
        """Like ``update``, but for polls of any age: each poll is filtered to the season in which it was fetched."""
        in_season = self.accepted(polls, widen).filter(FETCHED_IN_SEASON_EXPR)
        first_season = (
            in_season.selectExpr(f"min({season_start_year('date')})").first()[0]
            or FIRST_SEASON
        )
        self._load(polls, lambda: self._append_unseen(in_season, first_season))

    def upsert(
        self, feed: DataFrame, run_at: date, first_season: int = FIRST_SEASON
    ) -> None:
        """Repair the table by upserting the provider's latest version of every changed or missing match."""
        source = get_latest_versions(
            filter_by_season_range(self.accepted(feed), first_season)
        )
        target = self.table.read().selectExpr(
            "game_id", f"{sql.struct(MATCH_COLUMNS)} AS _stored"
        )
        new_or_changed = source.join(target, "game_id", "left").filter(
            f"NOT (_stored <=> {sql.struct(MATCH_COLUMNS)})"
        )
        changes = deliveries_to_store_rows(
            new_or_changed, "if(_stored IS NULL, 'inserted', 'updated')", run_at
        ).drop("_stored")
        self._load(feed, lambda: self.table.merge(materialize(changes), ["game_id"]))

    def set_aside(self, feed: DataFrame) -> None:
        """Quarantine incomplete deliveries in the rejected table, skipping duplicates and those already recorded."""
        incomplete = rejected(feed).distinct()
        if self.rejected.exists():
            incomplete = materialize(incomplete)
            existing_ids = self.rejected.near(incomplete).select("delivery_id")
            incomplete = incomplete.join(existing_ids, "delivery_id", "left_anti")
        self.rejected.append(incomplete)

    def _append_unseen(
        self, deliveries: DataFrame, first_season: int, run_at: date | None = None
    ) -> None:
        stored = self.table.read() if self.table.exists() else deliveries.limit(0)
        self.table.append(
            deliveries_to_store_rows(
                find_new_matches(deliveries, stored, first_season), "'inserted'", run_at
            )
        )

    def _load(self, feed: DataFrame, write_matches: Callable[[], object]) -> None:
        run_concurrently(self.spark, write_matches, lambda: self.set_aside(feed))
