"""Remove word sequences that also occur in an earlier document, using super-k-mer partitioning.

Tasks split their documents into super-k-mers and shuffle them into buckets by minimiser, where windows are counted
exactly by sorting. Two measures prevent a frequent passage or phrase from skewing a bucket. Super-k-mers are
deduplicated map-side, so only the earliest copy is shuffled. In addition, a first pass measures every bucket's load,
so that the windows of a skewed bucket can be redistributed across all the others by their own hashes.
"""

import math
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import (
    join_document_results,
    select_key_and_bytes,
    text_bytes,
)
from matchform.llm.spans import merge_spans
from matchform.llm.staging import staged
from matchform.llm.super_kmers import (
    SPAN_DTYPE,
    WHITESPACE_TO_SPACE_TABLE,
    BucketPartitioner,
    SuperKmers,
)
from matchform.llm.text_arrays import (
    TokenizedBlock,
    iter_block_slices,
    broadcast,
    iter_text_blocks,
    make_text_udf,
)
from matchform.operators.arrow_tasks import (
    Batches,
    iter_records,
    register_pickle_by_value,
)
from matchform.sources.scratch import materialize_with_metrics

register_pickle_by_value(__name__)

# Bytes of text that a task splits at a time, and approximate bytes of text whose windows go to one bucket.
CHUNK_BYTES = 3 * 1024 * 1024
BUCKET_BYTES = 2 * 1024 * 1024

# Caps the broadcast bitmap of skewed buckets at 16 MiB.
MAX_BUCKETS = 2**27
BUCKETS_PER_PARTITION = 4

# A bucket is skewed if it would receive more than this multiple of the mean word count.
CROWDING = 3
BLOCKS_PER_SAMPLE = 256

# A bucket deduplicates its super-k-mers each time it has received this many compressed bytes.
FOLD_BYTES = 8 * 1024 * 1024

# Bucket ids at or below this sentinel mark rows whose spans are already resolved as duplicates.
RESOLVED_MARKER = -1


def remove_repeated_windows(
    docs: DataFrame, window_words: int = 13, minimiser_words: int = 3
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` (word offsets) and ``kept_text`` (space-joined kept words).

    A word is removed if it is part of ``window_words`` consecutive words that also occur in a document with a smaller
    ``doc_id``. Words are split on whitespace and compared exactly. Windows are matched against the original input, and
    repeats confined to a single document are kept. ``minimiser_words`` affects only performance, not the result.

    Null text has no words, texts shorter than a window keep all their words, and texts of any length are searched in
    full. Rows with the same id and text count as one document and get the same result. Different texts with the same
    id are ordered by hash, and null ids sort last.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("A window and a minimiser need at least one word")
    spans_df = _find_spans_to_remove(
        select_key_and_bytes(docs), window_words, min(minimiser_words, window_words)
    )
    return join_document_results(
        docs, spans_df, lambda result: _remove_word_spans(result.spans)
    )


@staged
def _find_spans_to_remove(
    texts_df: DataFrame, window_words: int, minimiser_words: int
) -> DataFrame:
    """Return the merged ``spans`` of words to remove for each ``key`` that has any."""
    partitioner = BucketPartitioner(
        window_words, minimiser_words, _choose_bucket_count(texts_df)
    )
    broadcast_partitioner = broadcast(
        texts_df.sparkSession,
        partitioner._replace(crowded=_find_skewed_buckets(texts_df, partitioner)),
    )

    def map_to_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            super_kmers, buckets = SuperKmers.cut(chunk, broadcast_partitioner.value)
            unresolved_indices, resolved_spans = super_kmers.fold()
            if len(unresolved_indices):
                yield super_kmers.take(unresolved_indices).parcels(
                    buckets[unresolved_indices]
                )
            if len(resolved_spans):
                spans_only = SuperKmers(
                    resolved_spans,
                    pa.repeat(pa.scalar(b"", pa.large_binary()), len(resolved_spans)),
                )
                yield spans_only.parcels(
                    RESOLVED_MARKER
                    - (resolved_spans["id"] ^ resolved_spans["digest"])
                    % partitioner.n_buckets
                )

    def reduce_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for bucket, records in groupby(iter_records(batches), itemgetter(0)):
            kmer_batches = _iter_super_kmer_batches(records)
            for spans in (
                (batch.spans for batch in kmer_batches)
                if bucket <= RESOLVED_MARKER
                else _find_repeated_spans(kmer_batches, window_words)
            ):
                yield pa.record_batch(
                    {
                        name: np.ascontiguousarray(spans[name])
                        for name in SPAN_DTYPE.names
                    }
                )

    serialized_df = texts_df.select("text", "key.*").mapInArrow(
        map_to_buckets, "bucket long, spans binary, strings binary"
    )
    partitioned_df = serialized_df.repartition("bucket").sortWithinPartitions("bucket")
    spans_df = partitioned_df.mapInArrow(
        reduce_buckets, "id long, digest long, start int, end int"
    )
    doc_spans_df = spans_df.groupBy("id", "digest").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return doc_spans_df.select(
        F.struct("id", "digest").alias("key"),
        merge_spans(F.col("spans")).alias("spans"),
    )


def _choose_bucket_count(texts_df: DataFrame) -> int:
    n_bytes = texts_df.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(math.ceil(n_bytes / BUCKET_BYTES), BUCKETS_PER_PARTITION * n_partitions),
        MAX_BUCKETS,
    )


def _find_skewed_buckets(
    texts_df: DataFrame, partitioner: BucketPartitioner
) -> np.ndarray | None:
    """Return a bitmap with a bit set for each skewed bucket, or ``None`` if there are none."""

    def compute_bucket_loads(batches: Batches) -> Iterator[pa.RecordBatch]:
        runs = (
            partitioner.runs(TokenizedBlock(block, WHITESPACE_TO_SPACE_TABLE))[1:]
            for block in iter_text_blocks(batches)
        )
        for run_batch in batched(runs, BLOCKS_PER_SAMPLE):
            n_words, buckets = map(np.concatenate, zip(*run_batch))
            unique_buckets, inverse = np.unique(buckets, return_inverse=True)
            yield pa.record_batch(
                {
                    "bucket": unique_buckets,
                    "load": np.bincount(inverse, n_words).astype(np.int64),
                }
            )

    partial_loads_df = texts_df.select("text").mapInArrow(
        compute_bucket_loads, "bucket long, load long"
    )
    loads_df, metrics = materialize_with_metrics(
        partial_loads_df.groupBy("bucket").agg(F.sum("load").alias("load")),
        n="sum(load)",
    )
    skewed_df = loads_df.filter(
        F.col("load") > CROWDING * (metrics["n"] or 0) / partitioner.n_buckets
    )
    by_bitmap_word = skewed_df.groupBy(F.expr("bucket DIV 64 AS word"))
    bitmap_words = by_bitmap_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bucket % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(partitioner.n_buckets // 64 + 1, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap if bitmap_words.num_rows else None


def _iter_chunks(batches: Batches) -> Iterator[pa.Table]:
    blocks, n_bytes = [], 0
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch["text"])
    ):
        blocks.append(block)
        n_bytes += block.nbytes
        if n_bytes >= CHUNK_BYTES:
            yield pa.Table.from_batches(blocks)
            blocks, n_bytes = [], 0
    if blocks:
        yield pa.Table.from_batches(blocks)


def _iter_super_kmer_batches(
    records: Iterator[tuple[int, bytes, bytes]],
) -> Iterator[SuperKmers]:
    """Deserialize one bucket's records in batches of about ``FOLD_BYTES``."""
    buffer, n_bytes = [], 0
    for _, spans, strings in records:
        if n_bytes >= FOLD_BYTES:
            yield SuperKmers.unpacked(*zip(*buffer))
            buffer, n_bytes = [], 0
        buffer.append((spans, strings))
        n_bytes += len(spans) + len(strings)
    yield SuperKmers.unpacked(*zip(*buffer))


def _find_repeated_spans(
    kmer_batches: Iterator[SuperKmers], window_words: int
) -> Iterator[np.ndarray]:
    """Yield one bucket's repeated spans, retaining each distinct super-k-mer once however many tasks sent it."""
    accumulated = next(kmer_batches)
    for batch in kmer_batches:
        accumulated = accumulated.extended(batch)
        unresolved_indices, resolved_spans = accumulated.fold()
        accumulated = accumulated.take(unresolved_indices)
        yield resolved_spans
    yield accumulated.repeats(window_words)


def _remove_word_spans(spans: Column) -> Column:
    def remove_words(
        texts: list[bytes], spans_per_text: list[list[dict] | None]
    ) -> Iterator[tuple]:
        for text, text_spans in zip(texts, spans_per_text):
            words, kept_words, position = text.split(), [], 0
            for span in text_spans or ():
                kept_words += words[position : span["start"]]
                position = span["end"]
            kept_words += words[position:]
            yield len(words), len(words) - len(kept_words), text_spans or [], b" ".join(
                kept_words
            )

    fields = "n_words: long, n_removed: long, removed_spans: array<struct<start: int, end: int>>, kept_text"
    # Pass the text as binary so that invalid UTF-8 round-trips unchanged.
    return make_text_udf(remove_words, f"struct<{fields}: binary>")(
        text_bytes(), spans
    ).cast(f"struct<{fields}: string>")
