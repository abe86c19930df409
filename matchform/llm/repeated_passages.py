"""Remove every passage that occurs more than once in a corpus, using sharded run-length indexes.

An index of the whole corpus would not fit in one task, so windows are partitioned into shards by an anchor (a
minimiser): the smallest hash among the window's shorter substrings (Roberts et al. 2004). Equal windows have equal
anchors and so always land in the same shard. Consecutive windows that share an anchor are shuffled together as a
fragment, and fragments with a unique anchor are filtered out before their text is shuffled. Each distinct fragment
is indexed once, with its occurrence count. If an anchor is skewed, with too many distinct fragments, these are
recursively repartitioned by longer anchors, up to the full window.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.llm.documents import (
    join_document_results,
    select_key_and_bytes,
    text_bytes,
)
from matchform.llm.expressions import let
from matchform.llm.run_length_index import RunLengthIndex
from matchform.llm.spans import merge_spans, total_length, remove_spans
from matchform.llm.staging import stage, staged
from matchform.llm.text_arrays import (
    GOLDEN_RATIO_64,
    iter_block_slices,
    read_uint64_windows,
    is_run_start,
    offsets,
)
from matchform.operators.arrow_tasks import (
    Batches,
    map_to_records,
    iter_records,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Number of windows whose anchors are computed at a time, regardless of text length.
STRIDE = 32 * 1024

# An anchor is skewed if fewer than this many anchors of its size would fill a shard.
MIN_ANCHORS = 4

# Each repartitioning of skewed fragments divides the number of candidate substrings per window by this factor.
CANDIDATE_REDUCTION_FACTOR = 6

# A fragment is searched for internal repeats if this many bytes common to all its windows occur twice in it.
CORE_BYTES = 32

FRAGMENT_KEY_COLUMNS = ("anchor", "digest")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 128 * 1024
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed_spans`` and ``kept_bytes``, all computed on the UTF-8 encoded text.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also starts at any other position in
    the input, including in the same text, so every occurrence of a passage is removed. ``removed_spans`` are the
    maximal spans of such bytes. ``kept_bytes`` is binary because a span can end inside a multi-byte character. A task
    indexes about ``shard_bytes`` at a time; this setting affects only performance, not the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts of any length are searched
    in full. Every row counts as a document, even without an id, so duplicate rows all have their text removed.
    """
    if not 24 <= min_bytes <= shard_bytes // 2 or shard_bytes > 512 * 1024:
        raise ValueError(
            "min_bytes must be between 24 and half of shard_bytes, and shard_bytes at most 512 KiB"
        )
    texts_df = select_key_and_bytes(docs).withColumn("copies", F.lit(1).cast("long"))
    spans_df = _find_repeated_spans(
        texts_df, min_bytes, 2 * min_bytes // 3, shard_bytes
    )
    return join_document_results(
        docs,
        spans_df,
        lambda result: _build_removal_result(F.coalesce(result.spans, F.array())),
    )


def _build_removal_result(spans: Column) -> Column:
    return F.struct(
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        spans.alias("removed_spans"),
        remove_spans(text_bytes(), spans).alias("kept_bytes"),
    )


@staged
def _find_repeated_spans(
    texts_df: DataFrame, min_bytes: int, n_candidates: int, shard_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` of each ``key`` that has any, with ``n_candidates`` possible anchors per window."""
    occurrences_df = _find_recurring_fragments(texts_df, min_bytes, n_candidates)
    distinct_df = stage(_join_fragment_text(occurrences_df, texts_df))
    anchor_sizes_df = distinct_df.groupBy("anchor").agg(
        F.sum("length").alias("n_bytes")
    )
    skewed_anchors_df = stage(
        anchor_sizes_df.filter(
            f"n_bytes > {shard_bytes // MIN_ANCHORS} AND {n_candidates} > 1"
        ).select("anchor")
    )
    matches_df = _find_match_spans(
        distinct_df.join(skewed_anchors_df, "anchor", "left_anti"),
        min_bytes,
        shard_bytes,
    )
    if not skewed_anchors_df.isEmpty():
        skewed_df = distinct_df.join(skewed_anchors_df, "anchor", "left_semi")
        skewed_df = stage(
            skewed_df.select(
                F.struct(*FRAGMENT_KEY_COLUMNS).alias("key"), "text", "copies"
            )
        )
        skewed_matches_df = _find_repeated_spans(
            skewed_df,
            min_bytes,
            max(1, n_candidates // CANDIDATE_REDUCTION_FACTOR),
            shard_bytes,
        )
        matches_df = matches_df.union(skewed_matches_df.select("key.*", "spans"))
    exploded_df = occurrences_df.join(
        stage(matches_df), list(FRAGMENT_KEY_COLUMNS)
    ).select("key", "start", F.explode("spans").alias("span"))
    spans = F.expr(
        "collect_set(struct(start + span.start AS start, start + span.end AS end))"
    )
    return exploded_df.groupBy("key").agg(merge_spans(spans).alias("spans"))


@staged
def _find_recurring_fragments(
    texts_df: DataFrame, min_bytes: int, n_candidates: int
) -> DataFrame:
    """Return the fragments whose anchor occurs more than once. Only these can contain a repeated window."""
    fragments_df = stage(_split_into_fragments(texts_df, min_bytes, n_candidates))
    anchor_counts_df = fragments_df.groupBy("anchor").agg(
        F.expr("sum(copies + int(is_periodic)) AS n_uses")
    )
    recurring_anchors_df = stage(anchor_counts_df.filter("n_uses > 1").select("anchor"))
    return fragments_df.drop("is_periodic").join(
        recurring_anchors_df, "anchor", "left_semi"
    )


def _split_into_fragments(
    texts_df: DataFrame, min_bytes: int, n_candidates: int
) -> DataFrame:
    """Split texts into overlapping fragments so that each window belongs to exactly one fragment."""

    def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_block_slices(batch["text"]):
                text_indices, *columns = compute_fragment_arrays(
                    batch["text"][row_slice].to_pylist(), min_bytes, n_candidates
                )
                passthrough_columns = (
                    batch[row_slice]
                    .select(["key", "copies"])
                    .take(text_indices)
                    .columns
                )
                yield pa.record_batch(
                    passthrough_columns + columns,
                    [
                        "key",
                        "copies",
                        "start",
                        "length",
                        *FRAGMENT_KEY_COLUMNS,
                        "is_periodic",
                    ],
                )

    key_type = texts_df.schema["key"].dataType.simpleString()
    fragment_fields = (
        "start int, length int, anchor long, digest long, is_periodic boolean"
    )
    return texts_df.mapInArrow(
        split_batches, f"key {key_type}, copies long, {fragment_fields}"
    )


def compute_window_anchors(
    data: bytes, min_bytes: int, n_candidates: int
) -> np.ndarray:
    """Return the anchor for each position at which a full window starts."""
    anchor_bytes = min_bytes - n_candidates + 1
    hashes = read_uint64_windows(data)[: len(data) - 7].copy()
    width = 8
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        mixed = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64
        hashes = (mixed ^ (mixed >> 29))[:-step] * GOLDEN_RATIO_64 + mixed[step:]
        width = width + step
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes.view(np.int64)


def compute_fragment_arrays(
    texts: list[bytes], min_bytes: int, n_candidates: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's text index, start, length, anchor and digest, and whether it may have equal windows."""
    data = b"".join(texts)
    bounds = offsets([len(text) for text in texts])
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for chunk_start in range(0, len(data) - min_bytes + 1, STRIDE):
        overlap = min(chunk_start, 1)
        chunk_anchors = compute_window_anchors(
            data[chunk_start - overlap : chunk_start + STRIDE + min_bytes - 1],
            min_bytes,
            n_candidates,
        )
        is_start = is_run_start(chunk_anchors)[overlap:]
        is_start[
            bounds[(bounds >= chunk_start) & (bounds < chunk_start + len(is_start))]
            - chunk_start
        ] = True
        run_starts.append(chunk_start + np.flatnonzero(is_start))
        anchors.append(chunk_anchors[overlap:][is_start])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    text_indices = np.searchsorted(bounds, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(data)), bounds[text_indices + 1] - min_bytes + 1
    )

    # Periodic text produces long runs of one anchor, so split them. Runs that span two texts yield no fragment.
    n_fragments = np.maximum(0, -((run_starts - run_ends) // n_candidates))
    run_indices = np.repeat(np.arange(len(run_starts)), n_fragments)
    starts = (
        run_starts[run_indices]
        + (np.arange(len(run_indices)) - offsets(n_fragments)[run_indices])
        * n_candidates
    )
    ends = np.minimum(starts + n_candidates, run_ends[run_indices]) + min_bytes - 1
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    # All windows of a fragment contain the last window's prefix, so if two are equal, that prefix also occurs earlier.
    prefix_bytes = min(min_bytes - n_candidates + 1, CORE_BYTES)
    window_ranges = zip(starts.tolist(), (ends - min_bytes).tolist())
    earlier_matches = [
        data.find(data[last : last + prefix_bytes], start, last + prefix_bytes - 1)
        for start, last in window_ranges
    ]
    return (
        text_indices[run_indices],
        (starts - bounds[text_indices[run_indices]]).astype(np.int32),
        (ends - starts).astype(np.int32),
        anchors[run_indices],
        np.array(digests, np.uint64).view(np.int64),
        np.array(earlier_matches) >= 0,
    )


def _join_fragment_text(occurrences_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return each distinct fragment with its number of ``copies`` and the ``text`` of its first occurrence."""
    distinct_df = occurrences_df.groupBy(*FRAGMENT_KEY_COLUMNS, "length").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("first")
    )
    fragments_by_key_df = distinct_df.groupBy("first.key").agg(
        F.collect_list(
            F.struct(*FRAGMENT_KEY_COLUMNS, "length", "copies", "first.start")
        ).alias("wanted")
    )
    struct_expr = "struct(it.anchor, it.digest, it.length, it.copies, substring(whole, it.start + 1, it.length) AS text)"
    fragments_expr = let(f"transform(wanted, it -> {struct_expr})", whole="text")
    return (
        texts_df.select("key", "text")
        .dropDuplicates(["key"])
        .join(fragments_by_key_df, "key")
        .selectExpr(f"inline({fragments_expr})")
    )


def _find_match_spans(
    fragments_df: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the ``spans`` of each fragment that are covered by a match of at least ``min_bytes`` within its shard."""

    def search_partition(batches: Batches) -> Iterator[tuple]:
        for shard in _iter_shards(iter_records(batches), shard_bytes):
            anchors, digests, copies, texts = zip(*shard)
            for text_index, spans in find_long_matches(
                RunLengthIndex(texts, copies), min_bytes
            ):
                yield anchors[text_index], digests[text_index], spans

    partitioned_df = (
        fragments_df.select(*FRAGMENT_KEY_COLUMNS, "copies", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    schema = StructType.fromDDL(
        "anchor long, digest long, spans array<struct<start: int, end: int>>"
    )
    return map_to_records(partitioned_df, search_partition, schema)


def _iter_shards(fragments: Iterator[tuple], shard_bytes: int) -> Iterator[list[tuple]]:
    """Batch fragments into shards of about ``shard_bytes``, never splitting an anchor across shards."""
    shard, n_bytes = [], 0
    for fragment in fragments:
        if n_bytes >= shard_bytes and fragment[0] != shard[-1][0]:
            yield shard
            shard, n_bytes = [], 0
        shard.append(fragment)
        n_bytes += len(fragment[-1])
    if shard:
        yield shard


def find_long_matches(
    index: RunLengthIndex, min_bytes: int
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Yield the index of each text that has matches of at least ``min_bytes``, with the spans they cover."""
    is_long_match = index.matching_statistics() >= min_bytes
    edges = np.flatnonzero(np.diff(is_long_match, prepend=False))
    text_indices = np.searchsorted(index.bounds, edges[::2], "right") - 1
    starts = edges[::2] - index.bounds[text_indices]
    ends = edges[1::2] - index.bounds[text_indices] + min_bytes - 1
    for text_index, spans in groupby(
        zip(text_indices.tolist(), starts.tolist(), ends.tolist()), itemgetter(0)
    ):
        yield text_index, [span[1:] for span in spans]
