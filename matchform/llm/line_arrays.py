"""Compute the line summaries used by line deduplication with NumPy instead of Spark built-in functions.

Spark tokenizes and ranks words one object at a time. Vectorizing both passes over the words is much cheaper, but
requires Python on the executors. Both implementations remove the same lines.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import text_bytes
from matchform.llm.line_summaries import (
    HASH_BITS,
    SMALL_SET_SIZE,
    SUMMARY_COLUMNS,
    TOKEN_MASK,
)
from matchform.llm.text_arrays import (
    TokenizedBlock,
    iter_block_slices,
    is_run_start,
    mix64,
    offsets,
    iter_text_blocks,
)
from matchform.operators.arrow_tasks import Batches, register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE_TO_SPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def array_summaries(texts: DataFrame, min_percent: int, n_counters: int) -> DataFrame:
    """Return ``place``, ``SUMMARY_COLUMNS``, ``prefix`` and ``next_token`` for each non-blank line."""
    texts = texts.select(text_bytes().alias("text"), "key")
    broadcast_classes = texts.sparkSession.sparkContext.broadcast(
        _compute_frequency_classes(texts.select("text"), n_counters)
    )

    def summarize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_block_slices(batch["text"])
        ):
            lines_by_doc = [text.split(b"\n") for text in block["text"].to_pylist()]
            line_indices, columns = _summarize_line_block(
                [line for lines in lines_by_doc for line in lines],
                broadcast_classes.value,
                min_percent,
            )
            doc_offsets = offsets([len(lines) for lines in lines_by_doc])
            doc_indices = np.searchsorted(doc_offsets, line_indices, "right") - 1
            line_nos = (line_indices - doc_offsets[doc_indices]).astype(np.int32)
            yield pa.record_batch(
                {"key": block["key"].take(doc_indices), "line_no": line_nos, **columns}
            )

    location_schema = f"key {texts.schema['key'].dataType.simpleString()}, line_no int"
    summary_schema = "set_id long, size int, bits long, half_bits long, prefix array<int>, next_token int"
    summaries = texts.mapInArrow(
        summarize_batches, f"{location_schema}, {summary_schema}"
    )
    return summaries.selectExpr(
        "struct(key, line_no) AS place", *SUMMARY_COLUMNS, "prefix", "next_token"
    )


def _compute_frequency_classes(texts: DataFrame, n_counters: int) -> np.ndarray:
    """Return log-scaled corpus word counts, indexed by the low bits of the word hash."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for block in iter_text_blocks(batches):
            np.add.at(
                counts,
                TokenizedBlock(block, WHITESPACE_TO_SPACE_TABLE).hashes.view(np.int64)
                & (n_counters - 1),
                1,
            )
        nonzero_counters = np.flatnonzero(counts)
        yield pa.record_batch(
            {"counter": nonzero_counters, "count": counts[nonzero_counters]}
        )

    partial_counts = texts.mapInArrow(count_words, "counter long, count long")
    total_counts = (
        partial_counts.groupBy("counter").agg(F.sum("count").alias("count")).toArrow()
    )
    frequency_classes = np.zeros(n_counters, np.uint8)
    frequency_classes[total_counts["counter"].to_numpy()] = 3 * np.log2(
        total_counts["count"].to_numpy()
    )
    return frequency_classes


def _summarize_line_block(
    lines: list[bytes], frequency_classes: np.ndarray, min_percent: int
) -> tuple[np.ndarray, dict[str, object]]:
    """Return the indices of the non-blank lines and their summary columns."""
    words = TokenizedBlock(lines, WHITESPACE_TO_SPACE_TABLE)
    word_classes = frequency_classes[
        words.hashes.view(np.int64) & (len(frequency_classes) - 1)
    ].astype(np.uint64)
    ranks = word_classes << HASH_BITS | words.hashes >> (64 - HASH_BITS)
    order = np.argsort(ranks)
    ranks = ranks[
        order[
            np.argsort(
                words.owners.astype(np.min_scalar_type(len(lines)))[order],
                kind="stable",
            )
        ]
    ]
    distinct_indices = np.flatnonzero(is_run_start(ranks) | is_run_start(words.owners))
    ranks = ranks[distinct_indices]
    line_indices = words.owners[distinct_indices]

    starts = np.flatnonzero(is_run_start(line_indices))
    set_sizes = np.diff(starts, append=len(ranks))
    prefix_lengths = set_sizes - (min_percent * set_sizes - 1) // 100
    prefix_offsets = offsets(prefix_lengths)
    tokens = (
        ranks[
            np.arange(prefix_offsets[-1])
            + np.repeat(starts - prefix_offsets[:-1], prefix_lengths)
        ]
        & TOKEN_MASK
    )
    next_tokens = ranks.take(starts + prefix_lengths, mode="clip") & TOKEN_MASK
    bit_masks = (1 << (ranks & 63)).view(np.int64)
    return line_indices[starts], {
        "set_id": np.add.reduceat(mix64(ranks), starts).view(np.int64),
        "size": set_sizes.astype(np.int32),
        "bits": np.bitwise_xor.reduceat(bit_masks, starts),
        "half_bits": pa.array(
            np.bitwise_xor.reduceat(bit_masks * (ranks & 64 == 0), starts),
            mask=set_sizes <= SMALL_SET_SIZE,
        ),
        "prefix": pa.ListArray.from_arrays(prefix_offsets, tokens.astype(np.int32)),
        "next_token": pa.array(
            next_tokens.astype(np.int32), mask=prefix_lengths == set_sizes
        ),
    }
