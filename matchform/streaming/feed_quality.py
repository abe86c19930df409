"""Weekly data quality monitoring of the feed for incomplete rows and missing metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchform.functions.dates import week_start
from matchform.ingest.feed import IS_INCOMPLETE_EXPR
from matchform.schema import METRIC_COLUMNS
from matchform.sources.scratch import materialize
from matchform.streaming.runner import start
from matchform.workspace import Workspace

_COUNT_COLUMNS = ("n_deliveries", "n_rejected", "n_missing_metrics")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    A streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation combines
    duplicates before the shuffle. In a stream, ``current_timestamp`` identifies the micro-batch, even on replay,
    so a row is new if and only if all its occurrences have the same timestamp.
    """
    is_new = F.min("_batch") == F.max("_batch")
    flagged_df = (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(is_new.alias("_is_new"))
    )
    return flagged_df.filter("_is_new").drop("_is_new")


class FeedQuality:
    """Maintains one row of quality metrics per fetch week, using Spark's state store to deduplicate deliveries."""

    def __init__(self, workspace: Workspace):
        self._checkpoint = workspace.checkpoint("feed_quality")
        self._weeks = workspace.report("feed_quality")

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query on the feed."""
        has_missing_metric = " OR ".join(f"{name} IS NULL" for name in METRIC_COLUMNS)
        stats_df = feed_df.selectExpr(
            "delivery_id",
            f"{week_start('fetched_at')} AS week_start",
            "1L AS n_deliveries",
            f"bigint({IS_INCOMPLETE_EXPR}) AS n_rejected",
            f"bigint({has_missing_metric}) AS n_missing_metrics",
            "date AS first_date",
            "date AS last_date",
        )
        new_deliveries_df = deduplicate_stream(stats_df).drop("delivery_id")
        return start(
            new_deliveries_df,
            self._checkpoint,
            self.write_batch,
            every,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Return the current weekly metrics."""
        return self._weeks.read()

    def write_batch(self, stats_df: DataFrame, batch_id: str) -> None:
        """Add a micro-batch's new deliveries to the weekly totals. The table is small, so it is fully rewritten."""
        if self._weeks.exists():
            stats_df = stats_df.unionByName(self.read())
        weekly_df = stats_df.groupBy("week_start").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        # Even a replayed batch must be fully evaluated, or the state store would not commit it.
        self._weeks.replace(materialize(weekly_df), batch_id)
