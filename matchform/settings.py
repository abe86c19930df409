"""Per-task size limits. They are read from the Spark session config and never affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class NumericSetting(NamedTuple):
    """A numeric session setting and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# A skewed key with more rows than this is split across multiple tasks.
SLICE_ROWS = NumericSetting("spark.matchform.sliceRows", 50_000)

# A group with more cells (rows times columns) than this is never loaded into a single task's memory.
GROUP_CELLS = NumericSetting("spark.matchform.groupCells", 4_000_000)

# A streaming key with more rows than this is not stored as a single state store value.
STATE_ROWS = NumericSetting("spark.matchform.stateRows", 2_000)

# A lookup table whose uncompressed size exceeds this is shuffled instead of broadcast.
BROADCAST_BYTES = NumericSetting("spark.matchform.broadcastBytes", 64 * 1024 * 1024)

# A report over more cells (rows times columns) than this processes columns in batches to limit scratch space.
MERGE_BUCKET_CELLS = NumericSetting("spark.matchform.lotCells", 250_000_000)
