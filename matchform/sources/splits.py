"""Table partitioning schemes that let a job read and write only the partitions it needs."""

from collections.abc import Sequence
from typing import NamedTuple

from matchform.functions.dates import season_start_year


class PartitionSpec(NamedTuple):
    """An integer partition column called ``name``, computed from ``columns`` by the SQL ``expression``."""

    name: str
    columns: tuple[str, ...]
    expression: str


def partition_by_season(date_col: str) -> PartitionSpec:
    """Partition by the season start year of a date column."""
    return PartitionSpec("season_start", (date_col,), season_start_year(date_col))


def partition_by_hash(columns: Sequence[str], n_buckets: int) -> PartitionSpec:
    """Partition by key hash. The name includes the bucket count to distinguish folders written with another count."""
    return PartitionSpec(
        f"bucket_of_{n_buckets}",
        tuple(columns),
        f"pmod(xxhash64({', '.join(columns)}), {n_buckets})",
    )
