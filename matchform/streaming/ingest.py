"""Streaming insert-only ingestion into the match table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchform.concurrency import run_concurrently
from matchform.functions import sql
from matchform.functions.numeric import nullify_non_finite
from matchform.ingest.feed import (
    DELIVERY_ORDER,
    FETCHED_IN_SEASON_EXPR,
    IS_INCOMPLETE_EXPR,
    drop_null_extra_columns,
)
from matchform.ingest.store import deliveries_to_store_rows
from matchform.operators.bloom import bloom_anti_join
from matchform.schema import MATCH_SCHEMA
from matchform.sources.landed import read_landed_files
from matchform.sources.scratch import materialize, materialize_with_metrics
from matchform.sources.table import Table
from matchform.streaming.runner import start
from matchform.workspace import Workspace

_IS_STREAMED = "origin = 'streamed'"


class ContinuousIngest:
    """Inserts the first in-season delivery of each match into the match store.

    The state store holds the first delivery of each match, plus a marker for each match stored before the stream
    started. A micro-batch therefore never rereads those rows, only the ids that other jobs have added since. Later
    corrections are ignored. A row is replaced only when an out-of-order poll contains an earlier delivery of a match
    that this stream inserted.

    The stream populates the store's existing extra columns, and adds new ones if ``widen`` is set. Spark fixes the
    source schema at query start and the state schema permanently, so the state records each delivery's source file
    and undeclared columns are read from that file. The provider can add a column at any time without a restart.
    """

    def __init__(self, workspace: Workspace, widen: bool = False):
        self._widen = widen
        self._checkpoint = workspace.checkpoint("ingest")
        self._store = workspace.store
        self._initial_ids = Table(workspace.spark, f"{self._checkpoint}/initial_ids")

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on the feed."""
        candidates_df = feed_df.filter(
            f"{IS_INCOMPLETE_EXPR} OR {FETCHED_IN_SEASON_EXPR}"
        ).selectExpr(
            f"{IS_INCOMPLETE_EXPR} AS is_rejected",
            f"if({IS_INCOMPLETE_EXPR}, delivery_id, game_id) AS id",
            *DELIVERY_ORDER,
            f"{sql.struct(feed_df.columns)} AS delivery",
            "nullif(input_file_name(), '') AS file",
        )
        if (markers_df := self._marks()) is not None:
            candidates_df = candidates_df.unionByName(
                markers_df, allowMissingColumns=True
            )
        return start(
            _select_new_first_deliveries(candidates_df),
            f"{self._checkpoint}/stream",
            self.write_batch,
            every,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Return the matches inserted by the stream, with their delivery columns."""
        return self._store.table.read().filter(_IS_STREAMED).drop("origin", "run_at")

    def write_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        """Store a micro-batch's new first deliveries and quarantine its new incomplete rows."""
        batch_df, metrics = materialize_with_metrics(
            batch_df, n_displacing="count_if(displaces)", uris="collect_set(file)"
        )
        deliveries_df = self._with_undeclared(
            batch_df.select("delivery.*"), metrics["uris"]
        )
        run_concurrently(
            self._store.spark,
            lambda: self._add(deliveries_df, metrics["n_displacing"], batch_id),
            lambda: self._store.set_aside(deliveries_df),
        )

    def _with_undeclared(self, deliveries_df: DataFrame, uris: list[str]) -> DataFrame:
        """Join in the source file columns that the store accepts but the stream's schema does not include."""
        declared_columns = {name.lower() for name in deliveries_df.columns}
        if (
            not uris
            or not self._widen
            and declared_columns.issuperset(map(str.lower, self._store.extra_columns()))
        ):
            return deliveries_df
        landed_df = read_landed_files(deliveries_df.sparkSession, uris)
        extra_columns = [
            name
            for name in self._store.taken_columns(landed_df, self._widen)
            if name.lower() not in declared_columns
        ]
        if not extra_columns:
            return deliveries_df
        extras_df = nullify_non_finite(
            landed_df.select("delivery_id", *map(sql.quoted, extra_columns))
        ).dropDuplicates(["delivery_id"])
        return materialize(deliveries_df.join(extras_df, "delivery_id", "left"))

    def _add(
        self, deliveries_df: DataFrame, n_replacements: int, batch_id: str
    ) -> None:
        table = self._store.table
        external_writes_df = table.written_since(
            int(self._initial_ids.last_batch())
        ).filter(f"NOT ({_IS_STREAMED})")
        accepted_df = self._store.accepted(deliveries_df, self._widen)
        if self._widen:
            accepted_df = drop_null_extra_columns(accepted_df)
        new_rows_df = bloom_anti_join(
            deliveries_to_store_rows(accepted_df, "'streamed'"),
            external_writes_df,
            "game_id",
        )
        if n_replacements:
            table.merge(new_rows_df, ["game_id"], batch=batch_id)
        else:
            table.append(new_rows_df, batch_id)

    def _marks(self) -> DataFrame | None:
        """Return a stream of markers for the ids stored when the job first started, or None if there were none."""
        spark = self._store.spark
        table = self._store.table
        initial_ids = self._initial_ids
        if not table.exists():
            self._store.import_matches(spark.createDataFrame([], MATCH_SCHEMA))
        if not initial_ids.exists():
            initial_ids.replace(
                table.read().selectExpr("false AS is_rejected", "game_id AS id"),
                str(table.version()),
            )
        return (
            spark.readStream.schema(initial_ids.read().schema).parquet(
                *initial_ids.folders()
            )
            if initial_ids.folders()
            else None
        )


def _select_new_first_deliveries(candidates_df: DataFrame) -> DataFrame:
    """Return each ``delivery`` that became its id's earliest in this micro-batch, and if it ``displaces`` a prior one.

    The state is kept by an aggregation because map-side partial aggregation reduces frequently polled matches before
    the shuffle. Markers have a null timestamp, so they sort before all deliveries. ``current_timestamp`` identifies
    the micro-batch, even on replay.
    """
    first_delivery = F.min(
        F.struct(*DELIVERY_ORDER, "batch", "delivery", "file")
    ).alias("first")
    grouped = candidates_df.withColumn("batch", F.current_timestamp()).groupBy(
        "is_rejected", "id"
    )
    state_df = grouped.agg(
        first_delivery,
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("this_batch"),
    )
    updated_df = state_df.filter(
        "first.batch = this_batch AND first.delivery IS NOT NULL"
    )
    return updated_df.selectExpr(
        "first.delivery", "first.file", "first_batch != this_batch AS displaces"
    )
