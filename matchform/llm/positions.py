"""Global row numbering that tolerates skewed sort keys."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.staging import stage
from matchform.sources.scratch import create_small_df


def with_global_position(df: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` to an already materialized DataFrame, ordered by all of its columns.

    Rows are numbered within each range partition, and only per-partition statistics are collected to the driver. The
    input partition id is the last sort key, so even identical rows can be spread across range partitions.
    """
    sort_cols = [*df.columns, "read_at"]
    sorted_df = (
        df.withColumn("read_at", F.spark_partition_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    id_cols = {
        "range": F.spark_partition_id(),
        "counter": F.monotonically_increasing_id(),
    }
    numbered_df = stage(sorted_df.withColumns(id_cols).drop("read_at"))
    partition_stats = sorted(
        numbered_df.groupBy("range").agg(F.min("counter"), F.count("*")).collect()
    )
    start_positions = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_counter)
        for (partition_id, min_counter, _), start in zip(
            partition_stats, start_positions
        )
    ]
    joined_df = numbered_df.join(
        F.broadcast(create_small_df(df.sparkSession, offsets, "range int, shift long")),
        "range",
    )
    return joined_df.select(*df.columns, F.expr("counter + shift AS position"))
