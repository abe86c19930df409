"""Resample sources to target mixture weights using Poisson replication.

A source's sampling rate is its target output size divided by its input size. Each document is replicated a
Poisson-distributed number of times with that rate as the mean, using inverse transform sampling on a document hash.
Task retries therefore produce the same copies, and no per-source collect or sort is needed.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import document_key, get_unused_column_name
from matchform.operators.lookup import lookup_join
from matchform.sources.scratch import materialize_with_metrics, create_small_df

# Documents with more copies than this are split into chunks so that several tasks can replicate them.
COPIES_PER_ROW = 1000

# Null-safe join key: a null source maps to a value that cannot collide with any source name.
SOURCE_KEY_EXPR = "coalesce('=' || source, '')"


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``n_chars``, target ``share`` and sampling ``rate``.

    Shares are proportional to ``weights``, and unlisted sources get zero. Without weights, shares are proportional
    to source size raised to ``1 / temperature``. The target output size is ``epochs`` times the input character count.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    source_sizes = docs.groupBy("source").agg(
        F.expr("coalesce(sum(length(text)), 0) AS n_chars")
    )
    if weights is None:
        weighted = source_sizes.selectExpr("*", "double(n_chars) AS weight")
        exponent = 1 / temperature
    else:
        weights_df = create_small_df(
            docs.sparkSession, weights.items(), "name string, weight double"
        )
        joined = source_sizes.join(weights_df, F.expr("source <=> name"), "left")
        exponent = 1.0
        weighted = joined.selectExpr(
            "source", "n_chars", "if(n_chars > 0, coalesce(weight, 0), 0) AS weight"
        )
    weighted, metrics = materialize_with_metrics(
        weighted, n_chars="sum(n_chars)", heaviest="max(weight)"
    )
    # Sum the weights as decimals so that the rates do not depend on task completion order. Normalizing by the
    # maximum weight keeps them within the decimal range for any weight scale or corpus size.
    relative_weight = F.when(
        F.col("weight") > 0,
        F.pow(F.col("weight") / (metrics["heaviest"] or 1.0), exponent),
    ).otherwise(0.0)
    total_weight = weighted.select(
        F.sum(relative_weight.cast("decimal(38, 18)")).cast("double")
    ).first()[0]
    share = relative_weight / (total_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (metrics["n_chars"] or 0), "n_chars"), F.lit(0.0)
    )
    return weighted.select(
        "source", "n_chars", share.alias("share"), rate.alias("rate")
    )


def poisson_quantile(mean: Column, uniform: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``uniform``.

    Probability masses are computed in log space to avoid underflow for large means. The cost is linear in ``mean``.
    """

    def accumulate_cdf(acc: Column, count: Column) -> Column:
        cdf = acc.below + F.exp(acc.log_mass)
        return F.struct(
            (acc.log_mass + F.log(mean / count)).alias("log_mass"),
            cdf.alias("below"),
            F.when(cdf <= uniform, count).otherwise(acc.drawn).alias("drawn"),
        )

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12))
    initial_state = F.struct(
        (-mean).alias("log_mass"),
        F.lit(0.0).alias("below"),
        F.lit(0).cast("long").alias("drawn"),
    )
    return F.when(
        mean > 0, F.aggregate(counts, initial_state, accumulate_cdf).drawn
    ).otherwise(0)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Upsample or downsample documents to the shares from ``compute_sampling_rates`` and return them in random order.

    Each output row has the input columns, a zero-based ``copy`` index and the ``shuffle_key`` used to sort the result.
    Both the rows and their order are deterministic for a given input and seed.

    A null source is treated as a separate source. Null and empty texts add no weight but are sampled at their
    source's rate, and a source with no text at all is dropped. Long texts are never truncated. Rows with the same id
    and text get the same copy count and shuffle keys; the id may be null.
    """
    rates = compute_sampling_rates(docs, weights, temperature, epochs).selectExpr(
        f"{SOURCE_KEY_EXPR} AS source_key", "rate"
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.expr(SOURCE_KEY_EXPR).alias("source_key"),
        F.xxhash64(F.lit(seed), document_key()).alias("draw"),
    )
    uniform = F.shiftrightunsigned("draw", 11) / 2.0**53
    hash_col, count_col, offset_col, salt_col = (
        f"{get_unused_column_name(docs)}_{name}"
        for name in ("draw", "count", "first", "salt")
    )
    sampled = lookup_join(keyed_docs, rates, ["source_key"]).withColumn(
        count_col, poisson_quantile(F.col("rate"), uniform)
    )
    docs_with_counts = sampled.withColumnRenamed("draw", hash_col).select(
        "row.*", hash_col, count_col
    )
    offsets_expr = (
        f"if({count_col} > 0, sequence(0, {count_col} - 1, {COPIES_PER_ROW}), NULL)"
    )
    chunks = docs_with_counts.withColumn(offset_col, F.expr(f"explode({offsets_expr})"))
    if not rates.filter(f"rate > {COPIES_PER_ROW}").isEmpty():
        chunks = chunks.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            hash_col,
            offset_col,
        )
    copy_indices_expr = f"sequence({offset_col}, least({offset_col} + {COPIES_PER_ROW}, {count_col}) - 1)"
    copies = chunks.withColumn(
        "copy", F.expr(f"explode({copy_indices_expr})")
    ).withColumn("shuffle_key", F.xxhash64(hash_col, "copy"))
    # Duplicate input rows share a shuffle key. Salt the sort with the partition id to spread them across tasks.
    salted = copies.drop(hash_col, count_col, offset_col).withColumn(
        salt_col, F.spark_partition_id()
    )
    return salted.orderBy("shuffle_key", salt_col).drop(salt_col)
