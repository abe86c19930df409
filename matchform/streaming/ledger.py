"""The one version of each match that a stream currently counts, kept in Spark's state store."""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchform.ingest.feed import DELIVERY_ORDER
from matchform.operators.arrow_tasks import Batches
from matchform.streaming.entries import SORT_KEY_CHARS, decode_content, encode_entry

# This many consecutive ids share one key of the store, which bounds its value. Providers count their ids up, so the
# price of a call into Python is shared by many matches.
IDS_PER_BUCKET = 128


def build_version_changelog(
    deliveries: DataFrame, columns: Sequence[str], latest_wins: bool
) -> DataFrame:
    """Turn a stream of deliveries into one of changes to the ``columns`` of each match's first or latest version.

    A version that starts to count comes with the ``sign`` 1, and the one it displaces with -1. A delivery that loses,
    or wins with the same values, yields nothing, so a poll that repeats its season goes no further than this.
    """
    pick = max if latest_wins else min
    content = deliveries.select(*columns).schema

    def best_of_each_batch(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = (
                pa.table(batch)
                .group_by("game_id", use_threads=False)
                .aggregate([("version", pick.__name__)])
            )
            yield from best.rename_columns(["game_id", "version"]).to_batches()

    def update(
        page: tuple, offers: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        held = dict(zip(*state.get)) if state.exists else {}
        best = dict(held)
        for offered in offers:
            for game_id, version in zip(
                offered["game_id"].tolist(), offered["version"].tolist()
            ):
                best[game_id] = pick(version, best.get(game_id, version))
        if best != held:
            state.update((list(best), list(best.values())))
        pairs = ((version, held.get(game_id)) for game_id, version in best.items())
        changed = [
            (new, old)
            for new, old in pairs
            if old is None or new[SORT_KEY_CHARS:] != old[SORT_KEY_CHARS:]
        ]
        # A worker holds states back until it has enough rows to send, so every page returns at least a blank one.
        yield pd.DataFrame(changed or [(None, None)], columns=["incoming", "outgoing"])

    offers = deliveries.select(
        "game_id", encode_entry(*DELIVERY_ORDER, content).alias("version")
    )
    pages = offers.mapInArrow(best_of_each_batch, "game_id long, version string")
    pairs = pages.withColumn(
        "page", F.expr(f"game_id - pmod(game_id, {IDS_PER_BUCKET})")
    ).groupBy("page")
    pairs = pairs.applyInPandasWithState(
        update,
        "incoming string, outgoing string",
        "game_ids array<long>, versions array<string>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    signed = pairs.selectExpr(
        "stack(2, 1, incoming, -1, outgoing) AS (sign, version)"
    ).where("version IS NOT NULL")
    return signed.select("sign", F.inline(F.array(decode_content("version", content))))
