"""Version history of each match, updated incrementally from polls that may arrive out of order."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchform.ingest.feed import DELIVERY_ORDER, accepted
from matchform.operators.arrow_tasks import Batches, register_pickle_by_value
from matchform.schema import MATCH_COLUMNS
from matchform.sources.scratch import materialize
from matchform.streaming.entries import (
    SORT_KEY_CHARS,
    TIME_CHARS,
    decode_content,
    encode_entry,
    decode_time,
)
from matchform.streaming.ledger import IDS_PER_BUCKET
from matchform.streaming.runner import start
from matchform.streaming.upserts import UpsertTable
from matchform.workspace import Workspace

register_pickle_by_value(__name__)

_CONTENT_COLUMNS = [name for name in MATCH_COLUMNS if name != "game_id"]
_STATE_SCHEMA = "game_ids array<long>, orders array<string>, content_nos array<int>, contents array<string>"

# Maps (match id, poll time) to the encoded entry for the last delivery of that match in that poll.
Snapshots = dict[tuple[int, str], str]


class MatchVersions:
    """Maintains the output of ``build_version_history`` incrementally, without reprocessing the feed.

    A late poll can split a version and a late delivery can merge two, so the state keeps a snapshot from every poll.
    State is partitioned into periods of ``period_days``, which must not change after the first run. Each state value
    holds one period's polls, with one snapshot per match and poll. Use a shorter period for very frequent polls.
    """

    def __init__(self, workspace: Workspace, period_days: int = 91):
        if period_days < 1:
            raise ValueError("A period needs at least one day")
        self._checkpoint = workspace.checkpoint("match_versions")
        self._period_days = period_days
        self.output = UpsertTable(
            workspace.table("match_version_runs"), ("game_id", "period")
        )

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming the feed."""
        runs_df = _compute_changed_runs(accepted(feed), self._period_days)
        return start(
            runs_df, self._checkpoint, self.write_batch, every, output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return the version history. Versions are numbered on read, so a late poll only rewrites its own period."""
        return _versions(self.output.read())

    def write_batch(self, runs_df: DataFrame, batch_name: str) -> None:
        """Upsert the match periods changed by a micro-batch."""
        self.output.write(materialize(runs_df), batch_name)


def _compute_changed_runs(deliveries: DataFrame, period_days: int) -> DataFrame:
    """Return the ``runs`` of consecutive identical snapshots for each changed ``game_id`` and ``period``."""
    content_schema = deliveries.select(*_CONTENT_COLUMNS).schema
    period = F.expr(f"floor(unix_date(date(fetched_at)) / {period_days}) AS period")
    encoded_df = deliveries.select(
        "game_id",
        period,
        "fetched_at",
        encode_entry(*DELIVERY_ORDER, content_schema).alias("view"),
    )
    snapshots_df = encoded_df.mapInArrow(
        _deduplicate_polls, "game_id long, period long, view string"
    )
    buckets = snapshots_df.withColumn(
        "page", F.expr(f"game_id - pmod(game_id, {IDS_PER_BUCKET})")
    ).groupBy("page", "period")
    output_schema = (
        "game_id long, period long, openings array<string>, lengths array<long>"
    )
    changed_df = buckets.applyInPandasWithState(
        _update_state,
        output_schema,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    runs = F.zip_with(
        "openings",
        "lengths",
        lambda run_start, length: F.struct(
            decode_content(run_start, content_schema).alias("shown"),
            decode_time(run_start).alias("since"),
            length.alias("n_polls"),
        ),
    )
    return changed_df.where("openings IS NOT NULL").select(
        "game_id", "period", runs.alias("runs")
    )


def _deduplicate_polls(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        polls = pa.table(batch).group_by(
            ["game_id", "period", "fetched_at"], use_threads=False
        )
        latest = polls.aggregate([("view", "max")]).drop_columns("fetched_at")
        yield from latest.rename_columns({"view_max": "view"}).to_batches()


def _update_state(
    key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    (bucket, period), snapshots, changed_ids = (
        key,
        _deserialize_state(*state.get) if state.exists else {},
        set(),
    )
    for pdf in pdfs:
        for game_id, snapshot in zip(pdf["game_id"].tolist(), pdf["view"].tolist()):
            if snapshot > snapshots.get(
                poll_key := (game_id, snapshot[:TIME_CHARS]), ""
            ):
                snapshots[poll_key] = snapshot
                changed_ids.add(game_id)
    if changed_ids:
        state.update(_serialize_state(snapshots))
    sorted_snapshots = sorted(
        (game_id, snapshot)
        for (game_id, _), snapshot in snapshots.items()
        if game_id in changed_ids
    )
    run_starts = defaultdict(list)
    run_lengths = defaultdict(list)
    for _, run in groupby(
        sorted_snapshots, lambda pair: (pair[0], pair[1][SORT_KEY_CHARS:])
    ):
        (game_id, run_start), *rest = run
        run_starts[game_id].append(run_start)
        run_lengths[game_id].append(1 + len(rest))
    rows = [
        (game_id, period, run_starts[game_id], run_lengths[game_id])
        for game_id in run_starts
    ]
    # Workers buffer state updates until they have enough output rows, so each bucket emits at least a placeholder.
    yield pd.DataFrame(
        rows or [(bucket, period, None, None)],
        columns=["game_id", "period", "openings", "lengths"],
    )


def _serialize_state(
    snapshots: Snapshots,
) -> tuple[list[int], list[str], list[int], list[str]]:
    """Serialize snapshots to ``_STATE_SCHEMA``. Contents are dictionary-encoded, as most polls repeat them."""
    id_by_content: dict[str, int] = {}
    content_ids = [
        id_by_content.setdefault(snapshot[SORT_KEY_CHARS:], len(id_by_content))
        for snapshot in snapshots.values()
    ]
    sort_keys = [snapshot[:SORT_KEY_CHARS] for snapshot in snapshots.values()]
    return (
        [game_id for game_id, _ in snapshots],
        sort_keys,
        content_ids,
        list(id_by_content),
    )


def _deserialize_state(
    game_ids: list[int],
    sort_keys: list[str],
    content_ids: list[int],
    contents: list[str],
) -> Snapshots:
    polls = zip(game_ids, sort_keys, content_ids)
    return {
        (game_id, sort_key[:TIME_CHARS]): sort_key + contents[content_id]
        for game_id, sort_key, content_id in polls
    }


def _versions(periods_df: DataFrame) -> DataFrame:
    """Number each match's versions, merging runs with identical content across period boundaries."""
    over_clause = "OVER (PARTITION BY game_id ORDER BY period)"
    lag_lead_df = periods_df.selectExpr(
        "*",
        f"lag(element_at(runs, -1).shown) {over_clause} AS earlier",
        f"lead(runs[0].since) {over_clause} AS later",
    )
    cumulative_df = lag_lead_df.selectExpr(
        "*",
        f"sum(size(runs) - int(runs[0].shown <=> earlier)) {over_clause} AS n_so_far",
    )
    run_expr = (
        "struct(int(n_so_far - size(runs) + place + 1) AS version, run.shown AS shown, run.since AS since,"
        " run.n_polls AS n_polls, coalesce(get(runs, place - 1).shown, earlier) AS was,"
        " coalesce(get(runs, place + 1).since, later) AS ending)"
    )
    runs_df = cumulative_df.selectExpr(
        "game_id", f"inline(transform(runs, (run, place) -> {run_expr}))"
    )
    n_changed_expr = " + ".join(
        f"int(NOT (shown.{name} <=> was.{name}))" for name in _CONTENT_COLUMNS
    )
    versions_df = runs_df.groupBy("game_id", "version").agg(
        F.min_by("shown", "since").alias("shown"),
        F.min("since").alias("valid_from"),
        F.max_by("ending", "since").alias("valid_to"),
        F.sum("n_polls").alias("n_polls"),
        F.expr(f"max(if(was IS NULL, 0, {n_changed_expr})) AS n_changed"),
    )
    return versions_df.select(
        "game_id",
        "shown.*",
        "version",
        "valid_from",
        "valid_to",
        "n_polls",
        "n_changed",
    )
