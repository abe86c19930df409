"""Near-duplicate detection using MinHash LSH over word shingles.

Documents with identical shingle sets are collapsed into one node. Nodes whose signatures match in a band share an LSH
bucket, and candidate pairs are verified by exact Jaccard similarity. All pairs are compared only in small buckets. In
a large bucket each node is compared with one leader, which connects a cluster of near-duplicates in linear time. If a
large bucket still spans several connected components, as when unrelated documents share a passage, its nodes go
through an exact prefix-filtered similarity join. No bucket is dropped or truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.components import connected_components
from matchform.llm.documents import (
    NULL_ID_SENTINEL,
    join_document_results,
    document_key,
    select_key_and_bytes,
)
from matchform.llm.sketches import (
    compute_band_hashes,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from matchform.llm.staging import stage, staged
from matchform.llm.text_arrays import make_text_udf
from matchform.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum bucket size for all-pairs comparison. Larger buckets are compared against a leader.
SMALL_BUCKET_SIZE = 4

# Size, in 64-bit words, of each shingle set's bitmap filter in the exact join.
BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    LSH misses a pair of similarity ``s`` with probability about ``(1 - s ** band_bins) ** n_bands``: one in a
    million at the default threshold, and far less above it.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 51
    band_bins: int = 5


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that document.

    Text is tokenized on whitespace, with only A-Z lowercased. A text shorter than the shingle size forms a single
    shingle. The ``min_percent`` threshold is inclusive. Null, empty and blank texts never match, and long texts are
    never truncated.

    Rows with the same id and text get the same result. Different texts with the same id are separate documents,
    ordered by hash. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    """
    groups = _compute_duplicate_groups(docs, config)
    component_id_expr = f"nullif(root.id, {NULL_ID_SENTINEL}L) AS component_id"
    return join_document_results(
        docs,
        groups.selectExpr("key", "n_shingles", component_id_expr, "key = root AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row per group: the one that ``group_near_duplicates`` marks as ``kept``.

    Ties between rows with the same id and text go to the row whose JSON serialization sorts first.
    """
    representatives = _compute_duplicate_groups(docs, config).filter("key = root")
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
    deduplicated = (
        docs.select(document_key().alias("key"), F.struct("*").alias("row"))
        .groupBy("key")
        .agg(first_row.alias("row"))
    )
    return deduplicated.join(representatives, "key", "left_semi").select("row.*")


@staged
def _compute_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per ``key``, with its ``n_shingles`` and the smallest key in its group as ``root``."""
    texts = select_key_and_bytes(docs)
    sketches = stage(_compute_sketches(texts, config))
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    nodes = stage(
        by_fingerprint.agg(
            F.min("key").alias("node"), F.first("buckets").alias("buckets")
        )
    )
    memberships = _find_shared_buckets(nodes)
    candidate_texts = texts.withColumnRenamed("key", "node").join(
        memberships.select("node").distinct(), "node", "left_semi"
    )
    candidate_texts = stage(candidate_texts.dropDuplicates(["node"]))

    small_buckets = memberships.filter(f"count <= {SMALL_BUCKET_SIZE}")
    large_buckets = memberships.filter(f"count > {SMALL_BUCKET_SIZE}")
    roots = connected_components(
        _verify_candidate_pairs(
            _generate_small_bucket_pairs(small_buckets).union(
                _generate_leader_pairs(large_buckets)
            ),
            candidate_texts,
            config,
        )
    )
    unresolved = stage(
        candidate_texts.join(_find_unresolved_nodes(large_buckets, roots), "node")
    )
    if not unresolved.isEmpty():
        roots = connected_components(
            roots.union(
                _verify_candidate_pairs(
                    _generate_prefix_pairs(unresolved, config), candidate_texts, config
                )
            )
        )

    fingerprint_roots = stage(_with_root(nodes, roots).select("fingerprint", "root"))
    sketches_with_roots = sketches.join(fingerprint_roots, "fingerprint", "left")
    return sketches_with_roots.selectExpr(
        "key", "n_shingles", "coalesce(root, key) AS root"
    ).distinct()


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: list[bytes]) -> Iterator[tuple]:
        shingle_sets = compute_shingle_sets(batch, config.shingle_words)
        buckets = compute_band_hashes(
            compute_minhash_signatures(shingle_sets, config.n_bands * config.band_bins),
            config.n_bands,
        )
        return zip(
            map(len, shingle_sets), map(xxhash.xxh3_128_digest, shingle_sets), buckets
        )

    sketch_udf = make_text_udf(
        sketch_batch, "n_shingles long, fingerprint binary, buckets array<long>"
    )
    return texts.select("key", sketch_udf("text").alias("set")).select("key", "set.*")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and the bucket's node ``count`` for all buckets with at least two nodes."""
    memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
    return stage(
        memberships.join(
            stage(memberships.groupBy("bucket").count().filter("count > 1")), "bucket"
        )
    )


def _generate_small_bucket_pairs(memberships: DataFrame) -> DataFrame:
    pairs = memberships.selectExpr("bucket", "node AS one").join(
        memberships.selectExpr("bucket", "node AS other"), "bucket"
    )
    return pairs.filter("one > other").select("one", "other")


def _generate_leader_pairs(memberships: DataFrame) -> DataFrame:
    """Pair each node with the leader of each of its buckets.

    The leader is the member that appears in the most large buckets, as it is the likeliest to match the others.
    """
    centrality = F.count("*").over(Window.partitionBy("node"))
    ranked = memberships.select(
        "bucket", F.struct((-centrality).alias("rank"), "node").alias("standing")
    )
    leaders = stage(ranked.groupBy("bucket").agg(F.min("standing").node.alias("other")))
    return (
        memberships.join(leaders, "bucket")
        .filter("node != other")
        .selectExpr("node AS one", "other")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

    def meets_threshold(
        left_texts: list[bytes], right_texts: list[bytes]
    ) -> Iterator[bool]:
        unique_texts = list({*left_texts, *right_texts})
        shingles_by_text = dict(
            zip(unique_texts, compute_shingle_sets(unique_texts, config.shingle_words))
        )
        for left, right in zip(
            map(shingles_by_text.get, left_texts),
            map(shingles_by_text.get, right_texts),
        ):
            n_shared = len(np.intersect1d(left, right, assume_unique=True))
            yield 100 * n_shared >= config.min_percent * (
                len(left) + len(right) - n_shared
            )

    pairs = stage(
        pairs.selectExpr(
            "greatest(one, other) AS one", "least(one, other) AS other"
        ).distinct()
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            texts.selectExpr(f"node AS {side}", f"text AS {side}_text"), side
        )
    return pairs.filter(
        make_text_udf(meets_threshold, "boolean")("one_text", "other_text")
    ).select("one", "other")


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _find_unresolved_nodes(large_buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``node`` and ``root`` of every node in a large bucket that spans multiple components."""
    memberships = stage(_with_root(large_buckets, roots))
    mixed_buckets = (
        memberships.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("is_mixed"))
        .filter("is_mixed")
    )
    return (
        memberships.join(stage(mixed_buckets), "bucket", "left_semi")
        .select("node", "root")
        .distinct()
    )


def _generate_prefix_pairs(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate all cross-component pairs that could meet the threshold, using prefix filtering (Xiao et al. 2008).

    With shingles ordered rarest first, a pair's overlap is bounded by the number remaining in either set (``left``)
    from their first common shingle onward. Boilerplate sorts last, so it only pairs texts that consist mostly of it.

    Variants of the same template still pass that filter, so a bitmap filter is also applied. Each shingle found in
    multiple sets toggles one bit of its set's bitmap. The symmetric difference of two sets is then at least the
    Hamming distance of their bitmaps plus the number of shingles found in no other set. This bound prunes such pairs
    in the join condition, before they are emitted or verified (Sandes et al. 2020).
    """
    min_percent = config.min_percent

    def shingle_batch(batch: list[bytes]) -> Iterator[np.ndarray]:
        return (
            shingles.view(np.int64)
            for shingles in compute_shingle_sets(batch, config.shingle_words)
        )

    shingle_sets = nodes.select(
        "node",
        "root",
        make_text_udf(shingle_batch, "array<long>")("text").alias("shingles"),
    )
    tokens = stage(shingle_sets).selectExpr(
        "node", "root", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = stage(tokens.groupBy("shingle").count().filter("count > 1"))
    ranked = tokens.join(shared_shingles, "shingle").withColumns(
        _build_shared_shingle_stats()
    )
    probes = stage(ranked.filter(f"100L * left >= {min_percent}L * size"))
    index = probes.filter(f"{100 + min_percent}L * left >= {2 * min_percent}L * size")

    # Join probes to components before nodes, so that pairs within the same component are never generated.
    components = stage(index.selectExpr("shingle", "root AS target").distinct())
    cross_component_probes = probes.join(components, "shingle").filter("root != target")
    hamming_expr = " + ".join(
        f"bit_count(a.bits_{word} ^ b.bits_{word})" for word in range(BITMAP_WORDS)
    )
    is_candidate = F.expr(
        "a.shingle = b.shingle AND a.target = b.root AND a.size >= b.size"
        f" AND {100 + min_percent}L * least(a.left, b.left) >= {min_percent}L * (a.size + b.size)"
        f" AND {100 + min_percent}L * (a.n_common + b.n_common - ({hamming_expr})) >= {2 * min_percent}L * (a.size + b.size)"
    )
    return (
        cross_component_probes.alias("a")
        .join(index.alias("b"), is_candidate)
        .selectExpr("a.node AS one", "b.node AS other")
    )


def _build_shared_shingle_stats() -> dict[str, Column]:
    """Build window columns over each node's shared shingles: the number remaining (``left``), total and bitmap."""
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = F.pmod(F.shiftright("shingle", 6), BITMAP_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap_aggs = {
        f"bits_{word}": F.bit_xor(F.when(word_index == word, bit_mask).otherwise(0))
        for word in range(BITMAP_WORDS)
    }
    node_stats = {
        name: aggregate.over(full_window)
        for name, aggregate in {"n_common": F.count("*"), **bitmap_aggs}.items()
    }
    return {"left": F.row_number().over(frequency_window), **node_stats}
