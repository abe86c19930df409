"""What line deduplication needs to know of a line to find its matches, computed with built-in functions.

A line's distinct words are ordered by rank, rarest first. Its ``prefix`` is so many of the first that a similar
line must share one, and two if the ``next_token`` is added. Each word also flips one of 64 ``bits``, so two sets
differ in at least as many words as bits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.llm.expressions import has_word, split_line_words, split_lines
from matchform.llm.staging import stage

SUMMARY_COLUMNS = ("set_id", "size", "bits", "half_bits")

# A word's rank is its frequency class above this many bits of its hash. Its token is the lowest of those.
HASH_BITS = 56
TOKEN_MASK = 2**31 - 1

# Larger sets than this also record the flips of one half of all words, which in effect doubles their bits.
SMALL_SET_SIZE = 64


def built_in_summaries(
    texts: DataFrame, min_percent: int, n_counters: int
) -> DataFrame:
    """The ``place``, ``SUMMARY``, ``prefix`` and ``next_token`` of each line that has a word."""
    occurrences = texts.selectExpr(
        "key", f"posexplode({split_lines('text')}) AS (line_no, line)"
    ).filter(has_word("line"))
    hashes = f"transform({split_line_words('line')}, word -> xxhash64(word))"
    rank = (
        f"classes[hash & {n_counters - 1}] | shiftrightunsigned(hash, {64 - HASH_BITS})"
    )
    # ``classes`` is mentioned once, so the optimizer inlines the subquery and no row carries the array.
    ranked = occurrences.withColumn(
        "classes", _compute_frequency_classes(occurrences, n_counters)
    ).selectExpr(
        "struct(key, line_no) AS place",
        f"sort_array(array_distinct(transform({hashes}, hash -> coalesce({rank}, 0L)))) AS ranks",
    )
    n_prefix = f"size(ranks) - int(({min_percent}L * size(ranks) - 1) DIV 100)"
    return ranked.selectExpr(
        "place",
        "xxhash64(ranks) AS set_id",
        "size(ranks) AS size",
        f"{_build_xor_bitmap(128)} AS bits",
        f"if(size(ranks) > {SMALL_SET_SIZE}, {_build_xor_bitmap(64)}, NULL) AS half_bits",
        f"transform(slice(ranks, 1, {n_prefix}), rank -> int(rank & {TOKEN_MASK})) AS prefix",
        f"int(get(ranks, {n_prefix}) & {TOKEN_MASK}) AS next_token",
    )


def _compute_frequency_classes(occurrences: DataFrame, n_counters: int) -> Column:
    """One array that holds, at the low bits of a word's hash, the high bits of its rank: its count's logarithm."""
    used = occurrences.selectExpr(f"explode({split_line_words('line')}) AS word")
    counts = used.groupBy(
        F.expr(f"int(xxhash64(word) & {n_counters - 1}) AS counter")
    ).count()
    entry = "counter * 128L + least(int(3 * log2(count)), 127)"
    entries = counts.selectExpr(f"sort_array(collect_list({entry})) AS entries")
    # No word looks up an unused counter, so those take the class of the next one.
    n_slots = "int(entry DIV 128 - coalesce(get(entries, i - 1) DIV 128, -1))"
    slots = f"array_repeat(shiftleft(entry % 128, {HASH_BITS}), {n_slots})"
    classes = f"flatten(transform(entries, (entry, i) -> {slots}))"
    return stage(entries.selectExpr(f"{classes} AS classes")).scalar()


def _build_xor_bitmap(n_flipping: int) -> str:
    """The 64 bits after each of the ``ranks`` that is below ``n_flipping`` modulo 128 has flipped one."""
    flips = sql.array(
        f"shiftleft({int(bit < n_flipping)}L, {bit % 64})" for bit in range(128)
    )
    return f"aggregate(ranks, 0L, (flipped, rank) -> flipped ^ {flips}[rank & 127])"
