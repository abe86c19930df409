"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. A text can contain the window only if it contains all of them,
so with shingles ordered by ascending corpus frequency, the required prefix is just the rarest one. That shingle is
the join key. Its offset in the window determines where the window would start in the text, which gives the length
and position filters. Remaining candidates are verified by comparing the words at that position with the window.

Full texts are never shuffled: a fixed-size bit filter passes only the shingles that may match in the join.
"""

from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import (
    join_document_results,
    select_key_and_bytes,
    text_bytes,
)
from matchform.llm.spans import merge_spans, total_length
from matchform.llm.staging import stage
from matchform.llm.text_arrays import (
    PUNCTUATION_SPLIT_TABLE,
    HashFilter,
    TokenizedBlock,
    broadcast,
    count_hashes,
    make_text_udf,
)
from matchform.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 5,
    filter_slots: int = 2**25,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` by matching benchmark ``items``.

    ``items`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if it is
    shorter. A word is a hit if it lies within an occurrence of a window; ``hit_spans`` holds the (start, end) word
    offsets of each run of hits. A document is contaminated if it has a hit and at least ``min_percent`` percent of
    its words are hits. ``item_ids`` is a sorted array of strings. ``shingle_words`` and ``filter_slots`` (a power of
    two) affect only performance, never the result.

    Null and empty texts have no words, in both documents and items. Texts are never truncated. Duplicate rows and
    rows with a null id are processed like any other. ``item_ids`` is deduplicated, and an item with a null id
    produces hits but is not listed. Ties in shingle frequency are broken by offset.
    """
    item_windows = stage(_windows(items, window_words, shingle_words))
    windows = stage(item_windows.drop("item_id").distinct())
    widths = [
        row[0]
        for row in windows.selectExpr(f"least(length, {shingle_words})")
        .distinct()
        .collect()
    ]
    texts = select_key_and_bytes(docs)
    prefixes = stage(_select_prefix_shingles(windows, texts, widths, filter_slots))
    probe_udf = _build_probe_udf(_filter(prefixes, filter_slots), widths, window_words)
    probed = stage(
        texts.select("key", probe_udf("text").alias("found")).select("key", "found.*")
    )
    occurrences = _find_window_occurrences(probed, prefixes)
    spans_by_window = stage(
        occurrences.groupBy("key", "phrase").agg(F.collect_set("span").alias("spans"))
    )
    hit_spans = spans_by_window.groupBy("key").agg(
        merge_spans(F.flatten(F.collect_list("spans"))).alias("hit_spans")
    )
    item_ids = (
        spans_by_window.join(item_windows, "phrase")
        .groupBy("key")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    results = (
        probed.select("key", "n_words")
        .distinct()
        .join(hit_spans, "key", "left")
        .join(item_ids, "key", "left")
    )
    return join_document_results(
        docs, results, lambda result: _build_contamination_result(result, min_percent)
    )


def _windows(items: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Return each item's sliding windows with their ``phrase``, ``length`` in words and ordered ``shingles``."""

    def extract_windows(texts: list[bytes]) -> Iterator[list[tuple]]:
        for text in texts:
            tokens = TokenizedBlock([text], PUNCTUATION_SPLIT_TABLE)
            length = min(len(tokens.hashes), window_words)
            width = min(length, shingle_words)
            shingles = tokens.shingles(width).view(np.int64)
            starts = range(len(shingles) - length + 1) if length else ()
            yield [
                (
                    tokens.phrase(start, start + length),
                    length,
                    shingles[start : start + length - width + 1],
                )
                for start in starts
            ]

    windows_udf = make_text_udf(
        extract_windows,
        "array<struct<phrase: binary, length: int, shingles: array<long>>>",
    )
    windows = items.select(
        F.col("item_id").cast("string"), F.inline(windows_udf(text_bytes()))
    )
    return windows.withColumn("phrase", F.col("phrase").cast("string")).distinct()


def _filter(shingles: DataFrame, n_slots: int) -> Broadcast:
    """Broadcast a hash filter of the ``shingle`` column. ``n_slots`` bounds the data collected and broadcast."""
    slots = (
        shingles.selectExpr(f"shingle & {n_slots - 1} AS slot")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )
    return broadcast(shingles.sparkSession, HashFilter(slots, n_slots))


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int], n_slots: int
) -> DataFrame:
    """Select each window's rarest ``shingle`` and its ``offset``, dropping windows where it is not in the corpus."""
    shingles = windows.select(
        "phrase", "length", F.posexplode("shingles").alias("offset", "shingle")
    )
    shingle_filter = _filter(shingles, n_slots)

    def extract_candidate_hashes(block: list[bytes]) -> Iterator[np.ndarray]:
        tokens = TokenizedBlock(block, PUNCTUATION_SPLIT_TABLE)
        for width in widths:
            hashes = tokens.shingles(width)
            yield hashes[tokens.fit(shingle_filter.value.admitted(hashes), width)]

    counts = stage(
        count_hashes(texts.select("text"), extract_candidate_hashes).withColumnRenamed(
            "hash", "shingle"
        )
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle"
    )
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("phrase", "length")
        .agg(F.min(sort_key).alias("first"))
    )
    return rarest.filter("first.count > 0").select(
        "phrase", "length", "first.offset", "first.shingle"
    )


def _build_probe_udf(prefix_filter: Broadcast, widths: list[int], window_words: int):
    """Build a UDF that returns a text's word count and its candidate prefix shingles with position and context."""

    def probe_texts(texts: list[bytes]) -> Iterator[tuple]:
        tokens = TokenizedBlock(texts, PUNCTUATION_SPLIT_TABLE)
        probes = [[] for _ in texts]
        for width in widths:
            hashes = tokens.shingles(width).view(np.int64)
            for position in tokens.fit(
                prefix_filter.value.admitted(hashes), width
            ).tolist():
                text_idx = tokens.owners[position]
                text_start, text_end = tokens.bounds[text_idx : text_idx + 2].tolist()
                n_preceding = min(position - text_start, window_words - width)
                context = tokens.phrase(
                    position - n_preceding, min(position + window_words, text_end)
                )
                probes[text_idx].append(
                    (hashes[position], position - text_start, n_preceding, context)
                )
        return zip(tokens.counts.tolist(), probes)

    probe_fields = "shingle: long, place: long, lead: int, context: binary"
    return make_text_udf(
        probe_texts, f"n_words long, probes array<struct<{probe_fields}>>"
    )


def _find_window_occurrences(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``key``, ``phrase`` and ``span`` of every occurrence of a window in a text."""
    candidates = probed.select("key", "n_words", F.inline("probes")).join(
        prefixes, "shingle"
    )
    within_bounds = (
        "n_words >= length AND lead >= offset AND place - offset + length <= n_words"
    )
    matches_phrase = "array_join(slice(split(string(context), ' '), lead - offset + 1, length), ' ') = phrase"
    span_expr = (
        "struct(place - offset AS start, place - offset + length AS end) AS span"
    )
    return candidates.filter(
        f"CASE WHEN {within_bounds} THEN {matches_phrase} END"
    ).selectExpr("key", "phrase", span_expr)


def _build_contamination_result(result: Column, min_percent: int) -> Column:
    spans = F.coalesce(result.hit_spans, F.array())
    n_hit = total_length(spans)
    return F.struct(
        result.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        F.sort_array(F.coalesce(result.item_ids, F.array())).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * result.n_words)).alias(
            "contaminated"
        ),
    )
