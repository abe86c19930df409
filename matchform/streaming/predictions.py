"""Scoring fixture requests as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchform.concurrency import run_concurrently
from matchform.jobs.prediction import load_forecaster
from matchform.operators.lookup import lookup_join
from matchform.predictions.history import (
    explode_fixture_sides,
    build_model_inputs,
    get_gameweek_starts,
)
from matchform.predictions.scoring import predictions, unscorable
from matchform.schema import LEAGUE_KEY, TEAM_VENUE_KEY
from matchform.settings import SLICE_ROWS
from matchform.sources.scratch import materialize
from matchform.sources.splits import partition_by_hash
from matchform.sources.table import Table
from matchform.streaming.runner import start
from matchform.workspace import Workspace

MAX_PARTITIONS = 2**16


class RequestScorer:
    """Scores each request once, using the model and history that were published when the scorer was created.

    The history is static, so the stream is stateless. The history is partitioned by team and the gameweeks by league,
    once per version of the modeling table. The partition count grows with the history, and each micro-batch reads
    only the partitions it needs.
    """

    def __init__(self, workspace: Workspace):
        self._checkpoint = workspace.checkpoint("predictions")
        modeling_df = workspace.modeling.read()
        self._model = load_forecaster(workspace)
        self._history, self._openings = run_concurrently(
            workspace.spark,
            lambda: _write_partitioned_table(
                workspace, "history", modeling_df, TEAM_VENUE_KEY
            ),
            lambda: _write_partitioned_table(
                workspace, "gameweeks", get_gameweek_starts(modeling_df), LEAGUE_KEY
            ),
        )
        self.predictions = workspace.table("requests/predictions")
        self.unscorable = workspace.table("requests/unscorable")

    def start(self, fixtures: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming fixture requests."""
        return start(fixtures, self._checkpoint, self.write_batch, every)

    def write_batch(self, batch_df: DataFrame, batch_name: str) -> None:
        """Append a micro-batch's predictions and its unscorable fixtures."""
        teams_df = explode_fixture_sides(batch_df).select(*TEAM_VENUE_KEY)
        history_df = lookup_join(
            self._history.near(teams_df),
            teams_df.distinct(),
            TEAM_VENUE_KEY,
            "left_semi",
        )
        inputs_df = materialize(
            build_model_inputs(batch_df, history_df, self._openings.near(batch_df))
        )
        run_concurrently(
            inputs_df.sparkSession,
            lambda: self.predictions.append(
                predictions(inputs_df, self._model), batch_name
            ),
            lambda: self.unscorable.append(unscorable(inputs_df), batch_name),
        )


def _write_partitioned_table(
    workspace: Workspace, name: str, df: DataFrame, keys: Sequence[str]
) -> Table:
    spark = workspace.spark
    modeling = workspace.modeling
    partitioning = partition_by_hash(
        keys, min(modeling.read().count() // SLICE_ROWS.of(spark) + 1, MAX_PARTITIONS)
    )
    table = Table(spark, f"{workspace.folder}/requests/{name}", partitioning)
    rebalanced_df = (
        df.withColumn(partitioning.name, F.expr(partitioning.expression))
        .hint("rebalance", partitioning.name)
        .drop(partitioning.name)
    )
    table.replace(rebalanced_df, f"modeling version {modeling.version()}")
    return table
