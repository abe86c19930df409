"""Track the latest N entries per key in a stream with retractions, using bounded state.

Each key's state is a ``Tally``: its entry count and the entries above a lower bound, the floor. The floor is raised to
cap the number of retained entries. Tallies can be merged in any order, so each task pre-aggregates its rows before the
shuffle and a hot key with a third of all rows costs no more than any other.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from matchform.operators.arrow_tasks import (
    Batches,
    map_to_records,
    iter_records,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Extra entries retained per key. This is how many net retractions the state can absorb before fewer than N remain.
SPARE_ENTRIES = 24

LATEST_N_SCHEMA = (
    "n_entries long, floor string, entries array<string>, signs array<long>"
)


class Tally(NamedTuple):
    """A net entry count, plus the entries above ``floor`` whose net ``signs`` are nonzero, latest first."""

    n_entries: int
    floor: str
    entries: list[str]
    signs: list[int]

    @classmethod
    def total(cls, tallies: Iterable[tuple], capacity: int) -> "Tally":
        """Merge tallies, retaining at most ``capacity`` entries."""
        n_entries, floor, net_signs = 0, "", Counter()
        for count, tally_floor, entries, signs in tallies:
            n_entries, floor = n_entries + int(count), max(floor, tally_floor)
            for entry, sign in zip(entries, signs):
                net_signs[entry] += int(sign)
        entries = sorted(
            (entry for entry, sign in net_signs.items() if sign and entry > floor),
            reverse=True,
        )
        floor, entries = (
            max([floor, *entries[capacity : capacity + 1]]),
            entries[:capacity],
        )
        return cls(n_entries, floor, entries, [net_signs[entry] for entry in entries])


def track_latest_entries(changes_df: DataFrame, n_latest: int) -> DataFrame:
    """Emit ``n_entries`` and the latest ``n_latest`` ``entries`` for each ``key`` updated in a micro-batch.

    The input has string columns ``key`` and ``entry``, and a ``sign`` of 1 (insert) or -1 (retract). ``is_short`` flags
    keys whose spare entries were exhausted by retractions. Their latest entries must be recomputed from all changes.
    """
    capacity = n_latest + SPARE_ENTRIES

    def pre_aggregate(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            tallies_by_key = defaultdict(list)
            for key, entry, sign in iter_records([batch]):
                tallies_by_key[key].append((sign, "", [entry], [sign]))
            yield from (
                (key, *Tally.total(tallies, capacity))
                for key, tallies in tallies_by_key.items()
            )

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        tally = Tally(*state.get) if state.exists else Tally(0, "", [], [])
        for pdf in pdf_iter:
            tally = Tally.total(
                [tally, *zip(*(pdf[name].tolist() for name in Tally._fields))], capacity
            )
        state.update(tuple(tally))
        yield pd.DataFrame(
            {
                "key": key,
                "n_entries": [tally.n_entries],
                "entries": [tally.entries[:n_latest]],
            }
        )

    tally_schema = StructType.fromDDL(f"key string, {LATEST_N_SCHEMA}")
    grouped = map_to_records(
        changes_df.select("key", "entry", "sign"), pre_aggregate, tally_schema
    ).groupBy("key")
    output_schema = "key string, n_entries long, entries array<string>"
    latest_df = grouped.applyInPandasWithState(
        update_state,
        output_schema,
        LATEST_N_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return latest_df.selectExpr(
        "*", f"size(entries) < least(n_entries, {n_latest}) AS is_short"
    )
