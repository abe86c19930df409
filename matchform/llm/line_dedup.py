"""Remove near-duplicate lines across the corpus with an exact set-similarity join.

Each line is treated as a set of words. With words sorted globally, rarest first, two similar sets must share a
token in their prefixes (Xiao et al. 2008), so only prefix tokens are used as join keys. In a large corpus even those
can be frequent, and are then joined as token pairs (Wang et al. 2012). Length, position and bitmap filters (Sandes
et al. 2020) prune candidates inside the join, and the remaining pairs are verified against their words. None of the
filters produces false negatives. By default only built-in functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import join_document_results, document_key
from matchform.llm.expressions import (
    let_column,
    has_word,
    let,
    split_line_words,
    split_lines,
)
from matchform.llm.line_summaries import SUMMARY_COLUMNS, built_in_summaries
from matchform.llm.staging import stage, staged
from matchform.operators.lookup import WORD_BYTES, lookup_join
from matchform.operators.top import top_n_per_key

LineSummarizer = Callable[[DataFrame, int, int], DataFrame]

# Lower bounds on the size of the symmetric difference of two sets. The fine bound is null for small sets.
COARSE_HAMMING_DISTANCE = "bit_count(a.bits ^ b.bits)"
FINE_HAMMING_DISTANCE = "bit_count(a.half_bits ^ b.half_bits) + bit_count(a.bits ^ b.bits ^ a.half_bits ^ b.half_bits)"

# When at least this many lines end their prefixes with the same tokens, each is first compared with a few leaders only.
MIN_CLUSTER_LINES = 3
MAX_CLUSTER_LEADERS = 8

# When at least this many settled sets share a token, they are rekeyed so they never join with each other.
HOT_TOKEN_THRESHOLD = 64

# Larger sets would generate too many token pairs, so they always probe with single tokens.
MAX_PAIRED_SET_SIZE = 128


def deduplicate_lines(
    docs: DataFrame,
    min_percent: int = 80,
    counter_bits: int = 18,
    summarize: LineSummarizer = built_in_summaries,
    common_token: int = 1024,
) -> DataFrame:
    """Remove from ``text`` each line whose Jaccard similarity to an earlier line is at least ``min_percent``.

    Lines are ordered by ``doc_id`` and line number, and compared with all earlier input lines, including removed
    ones. Words must match exactly. Adds ``n_lines`` and ``n_removed_lines``, which count non-blank lines; blank lines
    are always kept. Word frequencies are tracked in ``2 ** counter_bits`` hashed counters, which take eight bytes each
    per task. A word in the prefixes of at least ``common_token`` lines is joined only as part of a token pair. These
    two settings and ``summarize`` affect performance only, never the result.

    Null or empty text is returned unchanged, and long lines are not truncated. The ``min_percent`` threshold is
    inclusive. Rows with the same id and text count as one document and get the same result. Different texts with the
    same id are ordered by hash, and null ids sort last.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    texts = docs.select(document_key().alias("key"), "text")
    retained_lines = _find_retained_lines(
        texts, min_percent, 2**counter_bits, summarize, common_token
    )
    return join_document_results(
        docs,
        retained_lines,
        lambda result: _build_dedup_result(F.coalesce(result.line_nos, F.array())),
    )


@staged
def _find_retained_lines(
    texts: DataFrame,
    min_percent: int,
    n_counters: int,
    summarize: LineSummarizer,
    common_token: int,
) -> DataFrame:
    """Return the ``line_nos`` to keep per ``key``: first occurrences of word sets that match no earlier set."""
    word_sets = _deduplicate_word_sets(summarize(texts, min_percent, n_counters))
    leader_pairs = _generate_leader_pairs(word_sets, min_percent)
    follower_ids = leader_pairs.selectExpr("one AS set_id").distinct()
    candidate_pairs = leader_pairs.union(
        _generate_prefix_pairs(word_sets, follower_ids, min_percent, common_token)
    )
    sets_with_text = _join_line_text(word_sets, candidate_pairs, texts)
    duplicates = _verify_candidate_pairs(candidate_pairs, sets_with_text, min_percent)
    # The first pass skipped follower-to-follower pairs, so run a second pass for followers that are still unmatched.
    follower_sets = stage(sets_with_text.join(follower_ids, "set_id", "left_semi"))
    remaining_pairs = _generate_prefix_pairs(
        follower_sets, duplicates.select("set_id").distinct(), min_percent, common_token
    )
    duplicates = duplicates.union(
        _verify_candidate_pairs(remaining_pairs, follower_sets, min_percent)
    )
    line_locations = word_sets.selectExpr(
        "place.key", "place.line_no AS first", "NULL AS removed"
    )
    line_locations = line_locations.union(
        duplicates.selectExpr("place.key", "NULL", "place.line_no")
    )
    line_nos = F.array_except(F.collect_list("first"), F.collect_list("removed"))
    return (
        line_locations.repartition("key").groupBy("key").agg(line_nos.alias("line_nos"))
    )


@staged
def _deduplicate_word_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct word set, with its ``SUMMARY_COLUMNS``, tokens and earliest ``place``."""
    grouped_by_set = summaries.groupBy(*SUMMARY_COLUMNS, "next_token")
    return grouped_by_set.agg(
        F.min("place").alias("place"), F.first("prefix").alias("prefix")
    )


def _passes_candidate_filters(min_percent: int) -> Column:
    """Return the bitmap and length filters for sets ``a`` and ``b``, with the most selective first."""
    max_scaled_distance = f"{100 - min_percent}L * (a.size + b.size)"
    return F.expr(
        f"{100 + min_percent}L * {COARSE_HAMMING_DISTANCE} <= {max_scaled_distance}"
        f" AND {100 + min_percent}L * coalesce({FINE_HAMMING_DISTANCE}, 0) <= {max_scaled_distance}"
        f" AND 100L * least(a.size, b.size) >= {min_percent}L * greatest(a.size, b.size)"
    )


@staged
def _generate_leader_pairs(word_sets: DataFrame, min_percent: int) -> DataFrame:
    """Pair each cluster member with its closest earlier leader, resolving near-duplicate clusters in linear time.

    The words unique to a near duplicate are rare and sort first, so the last two prefix tokens are shared with its
    cluster and serve as the cluster key (``crowd``). The leaders are the earliest sets that have those two tokens
    anywhere in their prefix.
    """

    def cluster_key_sql(position: str) -> str:
        return f"xxhash64(prefix[{position}], get(prefix, {position} - 1)) AS crowd"

    keyed_sets = word_sets.selectExpr(
        "place", *SUMMARY_COLUMNS, cluster_key_sql("size(prefix) - 1")
    )
    clusters = stage(
        keyed_sets.groupBy("crowd")
        .count()
        .filter(f"count >= {MIN_CLUSTER_LINES}")
        .select("crowd")
    )
    n_bytes = WORD_BYTES * clusters.count()
    prefix_bigrams = word_sets.selectExpr(
        "*", "explode(sequence(0, size(prefix) - 1)) AS position"
    ).selectExpr(
        "place",
        *SUMMARY_COLUMNS,
        cluster_key_sql("position"),
        "position = size(prefix) - 1 AS is_member",
    )
    cluster_entries = stage(
        lookup_join(prefix_bigrams, clusters, ["crowd"], "left_semi", n_bytes)
    )
    leaders = stage(
        top_n_per_key(
            cluster_entries, ["crowd"], ["place"], MAX_CLUSTER_LEADERS, "seniority"
        )
    )
    pairs = (
        cluster_entries.filter("is_member").alias("a").join(leaders.alias("b"), "crowd")
    )
    closest_leader = F.expr(
        f"min(struct({COARSE_HAMMING_DISTANCE}, b.set_id)).set_id AS other"
    )
    candidate_pairs = pairs.filter(
        _passes_candidate_filters(min_percent) & F.expr("b.place < a.place")
    )
    return candidate_pairs.groupBy(F.col("a.set_id").alias("one")).agg(closest_leader)


def build_probe_and_index(
    word_sets: DataFrame, settled_ids: DataFrame, min_percent: int, common_token: int
) -> tuple[DataFrame, DataFrame]:
    """Build the probe and index sides of the similarity join, with a row per set and join key (``token``).

    The larger set of a pair probes with its full prefix, while the smaller set only needs a shorter prefix indexed.
    Sets in ``settled_ids`` need not be compared with each other. When many of them share a token, they probe with its
    bitwise complement, under which only unsettled sets are indexed. A token shared by at least ``common_token``
    unsettled sets is joined only as part of a token pair.
    """
    flagged_sets = lookup_join(
        word_sets, settled_ids.withColumn("is_settled", F.lit(True)), ["set_id"]
    )
    flagged_sets = flagged_sets.withColumn(
        "pairable",
        F.expr(
            f"if(size <= {MAX_PAIRED_SET_SIZE}, concat(prefix, array(next_token)), NULL)"
        ),
    )
    entries = flagged_sets.select(
        *SUMMARY_COLUMNS,
        "is_settled",
        "pairable",
        F.posexplode("prefix").alias("position", "token"),
    )
    token_flags = entries.groupBy("token").agg(
        F.expr(f"count(is_settled) >= {HOT_TOKEN_THRESHOLD} AS is_busy"),
        F.expr(f"count_if(is_settled IS NULL) >= {common_token} AS is_common"),
    )
    frequent_tokens = stage(token_flags.filter("is_busy OR is_common"))
    entries = lookup_join(
        entries,
        frequent_tokens,
        ["token"],
        table_bytes=len(frequent_tokens.columns) * WORD_BYTES * frequent_tokens.count(),
    )
    probes = _expand_common_tokens(entries, "false").withColumn(
        "token", F.expr("if(is_busy AND is_settled, ~token, token)")
    )
    is_indexed = (
        f"{100 + min_percent}L * (size - position) >= {2 * min_percent}L * size"
    )
    may_match_unpaired = f"100L * size >= {min_percent * (MAX_PAIRED_SET_SIZE + 1)}"
    index = _expand_common_tokens(
        entries.filter(is_indexed), may_match_unpaired
    ).filter(is_indexed)
    index_tokens_sql = "explode(if(is_busy AND is_settled IS NULL, array(token, ~token), array(token)))"
    return probes, index.withColumn("token", F.expr(index_tokens_sql))


def _expand_common_tokens(entries: DataFrame, keep_single_sql: str) -> DataFrame:
    """Pair each common token with every later ``pairable`` token, keeping the original where ``keep_single_sql`` holds.

    The first two words shared by similar sets form such a pair in both. Sets small enough to match on a single word
    have no token after their prefix, and join on the pair formed with that null. Only one shared word precedes the
    second token, so the pair is assigned the position just before it.
    """
    second_positions = (
        f"sequence(position + if({keep_single_sql}, 0, 1), size(pairable) - 1)"
    )
    is_paired = f"is_common AND size <= {MAX_PAIRED_SET_SIZE}"
    entries = entries.withColumn(
        "second", F.expr(f"explode_outer(if({is_paired}, {second_positions}, NULL))")
    )
    token_sql = (
        "if(second > position, xxhash64(token, pairable[second]), token) AS token"
    )
    return entries.selectExpr(
        *SUMMARY_COLUMNS,
        "is_settled",
        "is_busy",
        token_sql,
        "greatest(position, second - 1) AS position",
    )


@staged
def _generate_prefix_pairs(
    word_sets: DataFrame, settled_ids: DataFrame, min_percent: int, common_token: int
) -> DataFrame:
    """Return the id pairs of all sets that pass the filters, excluding pairs with both ids in ``settled_ids``."""
    probes, index = build_probe_and_index(
        word_sets, settled_ids, min_percent, common_token
    )
    max_overlap = "least(a.size - a.position, b.size - b.position)"
    is_candidate = F.expr(
        "a.token = b.token AND (a.size > b.size OR a.size = b.size AND a.set_id > b.set_id)"
        " AND (a.is_settled IS NULL OR b.is_settled IS NULL)"
        f" AND {100 + min_percent}L * {max_overlap} >= {min_percent}L * (a.size + b.size)"
    )
    pairs = probes.alias("a").join(
        index.alias("b"), _passes_candidate_filters(min_percent) & is_candidate
    )
    return pairs.selectExpr("a.set_id AS one", "b.set_id AS other").distinct()


@staged
def _join_line_text(
    word_sets: DataFrame, pairs: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the sets that appear in a candidate pair, each joined with its ``line`` text."""
    candidate_ids = pairs.selectExpr("explode(array(one, other)) AS set_id").distinct()
    grouped_by_doc = lookup_join(
        word_sets, candidate_ids, ["set_id"], "left_semi"
    ).groupBy("place.key")
    sets_per_doc = grouped_by_doc.agg(
        F.collect_list(F.struct(*word_sets.columns)).alias("wanted")
    )
    extract_lines_sql = let(
        "transform(wanted, it -> struct(it AS it, parts[it.place.line_no] AS line))",
        parts=split_lines("text"),
    )
    return (
        texts.join(sets_per_doc, "key")
        .selectExpr(f"inline({extract_lines_sql})")
        .select("it.*", "line")
        .distinct()
    )


@staged
def _verify_candidate_pairs(
    pairs: DataFrame, sets_with_text: DataFrame, min_percent: int
) -> DataFrame:
    """Return the ``set_id`` and ``place`` of the later line in each pair that meets the Jaccard threshold."""
    pairs_with_text = pairs.join(
        sets_with_text.alias("a"), F.expr("one = a.set_id")
    ).join(sets_with_text.alias("b"), F.expr("other = b.set_id"))
    overlap = f"size(array_intersect({split_line_words('a.line')}, {split_line_words('b.line')}))"
    verified_pairs = pairs_with_text.filter(
        f"{100 + min_percent}L * {overlap} >= {min_percent}L * (a.size + b.size)"
    )
    later_line_sql = (
        "greatest(struct(a.place, a.set_id), struct(b.place, b.set_id)) AS later"
    )
    return (
        verified_pairs.selectExpr(later_line_sql)
        .select("later.set_id", "later.place")
        .distinct()
    )


def _build_dedup_result(line_nos: Column) -> Column:
    """Build a struct of the output columns from the line numbers of the retained non-blank lines."""

    def build_result_struct(split_text: Column) -> Column:
        n_lines = F.size(split_text.parts) - F.size(split_text.blanks)
        retained_lines = F.transform(
            F.sort_array(F.concat(line_nos, split_text.blanks)),
            lambda line_no: split_text.parts[line_no],
        )
        return F.struct(
            F.when(F.col("text").isNotNull(), F.concat_ws("\n", retained_lines)).alias(
                "text"
            ),
            n_lines.cast("long").alias("n_lines"),
            (n_lines - F.size(line_nos)).cast("long").alias("n_removed_lines"),
        )

    blank_line_nos = f"array_compact(transform(parts, (line, number) -> if({has_word('line')}, NULL, number)))"
    return let_column(
        F.expr(
            let(
                f"struct(parts AS parts, {blank_line_nos} AS blanks)",
                parts=split_lines("coalesce(text, '')"),
            )
        ),
        build_result_struct,
    )
