"""Helpers for starting streaming queries that write micro-batches to tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchform.sources.scratch import scratch_scope

POLL_INTERVAL_SECONDS = 1


def start(
    stream: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and a batch name that is stable across replays.

    ``every`` is a trigger interval such as ``"1 minute"``. If it is omitted, the query processes all available data
    and stops. For a stateful stream, ``write_batch`` must evaluate the whole batch exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a query with a new checkpoint does not reuse old batch names.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            write_batch(batch_df, f"{query_id}/{batch_id}")

    return _start_query(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        every,
    )


class Relay(NamedTuple):
    """Two chained streaming queries: one writes an event log and the other consumes it.

    Spark allows only one arbitrary stateful operator per query, so a job with per-match and per-team state needs two.
    """

    writing: StreamingQuery
    following: StreamingQuery

    @classmethod
    def start(
        cls,
        events: DataFrame,
        base_dir: str,
        transform: Callable[[DataFrame], DataFrame],
        write_batch: Callable[[DataFrame, str, Callable[[], DataFrame]], object],
        every: str | None = None,
    ) -> "Relay":
        """Write the events to a log under ``base_dir`` and start a second query that applies ``transform`` to it.

        ``write_batch`` also receives a function that reads the full log written so far.
        """
        spark = events.sparkSession
        log_path = f"{base_dir}/log"
        log_query = _start_query(
            events.writeStream.format("parquet").option("path", log_path),
            f"{base_dir}/writing",
            every,
        )
        if not every:
            log_query.awaitTermination()

        def write_with_log(batch_df: DataFrame, batch_name: str) -> None:
            write_batch(
                batch_df,
                batch_name,
                lambda: batch_df.sparkSession.read.schema(events.schema).parquet(
                    log_path
                ),
            )

        transformed_df = transform(
            spark.readStream.schema(events.schema).parquet(log_path)
        )
        return cls(
            log_query,
            start(transformed_df, f"{base_dir}/following", write_with_log, every),
        )

    def awaitTermination(self) -> None:
        """Wait for termination, as with a single query. If either query fails, the other is stopped."""
        try:
            while not self.following.awaitTermination(POLL_INTERVAL_SECONDS):
                if error := self.writing.exception():
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both queries."""
        for query in self:
            query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()
