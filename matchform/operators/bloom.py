"""Anti join against a much larger table, using a Bloom filter to avoid shuffling the whole table.

Spark injects runtime Bloom filters into some joins, but never on the right side of an anti join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.sources.scratch import materialize_with_metrics

# One 64-bit word per three keys gives a false positive rate of about 1 in 400.
KEYS_PER_WORD = 3
BITS_PER_KEY = 5

# Cap the filter at 16 MiB. Exceeding its capacity only raises the false positive rate.
MAX_WORDS = 2**21


def bloom_anti_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose bigint ``key`` is not in ``table``. The result is exact.

    The key range of ``df`` is pushed down to the table's files, and a Bloom filter on its keys discards nearly all
    remaining non-matching rows during the scan. Only the keys that pass the filter are shuffled.
    """
    df, metrics = materialize_with_metrics(
        df, n_keys=f"count({key})", low=f"min({key})", high=f"max({key})"
    )
    if not metrics["n_keys"]:
        return df
    in_range_df = table.select(key).filter(
        F.col(key).between(metrics["low"], metrics["high"])
    )
    return df.join(
        bloom_prefilter(in_range_df, df, key, metrics["n_keys"]), key, "left_anti"
    )


def bloom_prefilter(
    table: DataFrame, keys_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Filter ``table`` to the rows whose key is in ``keys_df``, plus a few false positives."""
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = f"int(pmod(hash({key}), {n_words}))"
    shifts = (
        f"int(shiftright(xxhash64({key}), {6 * i}) & 63)" for i in range(BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {shift})" for shift in shifts)
    zero_words = table.sparkSession.range(n_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        keys_df.selectExpr(f"{word_index} AS word", f"{bitmask} AS bits")
        .union(zero_words)
        .groupBy("word")
    )
    bitset_df = words.agg(F.bit_or("bits").alias("bits")).selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    )
    return table.filter(
        F.bitwise_not(F.get(bitset_df.scalar(), F.expr(word_index))).bitwiseAND(
            F.expr(bitmask)
        )
        == 0
    )
