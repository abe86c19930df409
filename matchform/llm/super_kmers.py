"""Word-level super-k-mers: runs of consecutive windows that share a minimiser, each packed as one string.

A window's minimiser is the smallest hash among its shingles. Identical windows have the same minimiser regardless of
position, so they land in the same bucket, while a run of windows stores its words only once (Deorowicz et al. 2015).
"""

from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from matchform.llm.text_arrays import (
    GOLDEN_RATIO_64,
    TokenizedBlock,
    is_run_start,
    mix64,
    offsets,
)
from matchform.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE_TO_SPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# A document key and a half-open range [start, end) of word positions in that document.
SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("digest", "<i8"), ("start", "<i4"), ("end", "<i4")]
)


class BucketPartitioner(NamedTuple):
    """Assigns windows to buckets by minimiser.

    ``crowded`` is a bitmap of skewed buckets, whose windows are partitioned by their own hash instead.
    """

    window_words: int
    minimiser_words: int
    n_buckets: int
    crowded: np.ndarray | None = None

    def runs(self, words: TokenizedBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, word count and bucket of each super-k-mer."""
        positions = words.fit(np.arange(len(words.hashes)), self.window_words)
        shingle_hashes = words.shingles(self.minimiser_words)
        minimisers = shingle_hashes.copy()
        for shift in range(1, self.window_words - self.minimiser_words + 1):
            np.minimum(
                minimisers[:-shift], shingle_hashes[shift:], out=minimisers[:-shift]
            )
        signatures = minimisers[positions]
        if self.crowded is not None:
            buckets = self._buckets(signatures)
            skewed_indices = np.flatnonzero(
                self.crowded[buckets >> 6] >> (buckets & 63) & 1
            )
            signatures[skewed_indices] = words.shingles(self.window_words)[
                positions[skewed_indices]
            ]
        run_starts = np.flatnonzero(
            is_run_start(signatures) | is_run_start(words.owners[positions])
        )
        n_words = np.diff(run_starts, append=len(positions)) + self.window_words - 1
        return positions[run_starts], n_words, self._buckets(signatures[run_starts])

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        return (mix64(signatures) % self.n_buckets).view(np.int64)


class SuperKmers(NamedTuple):
    """Super-k-mers as space-separated ``strings`` of words, with their source ``spans``."""

    spans: np.ndarray
    strings: pa.Array

    @classmethod
    def cut(
        cls, docs: pa.Table, partitioner: BucketPartitioner
    ) -> tuple["SuperKmers", np.ndarray]:
        """Extract the super-k-mers and their buckets from a table of ``id``, ``digest`` and ``text``."""
        words = TokenizedBlock(docs["text"].to_pylist(), WHITESPACE_TO_SPACE_TABLE)
        starts, n_words, buckets = partitioner.runs(words)
        doc_indices = words.owners[starts]
        spans = np.empty(len(starts), SPAN_DTYPE)
        spans["id"], spans["digest"] = (
            docs["id"].to_numpy()[doc_indices],
            docs["digest"].to_numpy()[doc_indices],
        )
        spans["start"] = starts - words.bounds[doc_indices]
        spans["end"] = spans["start"] + n_words
        words_and_gaps = _to_binary_array(
            words.data,
            np.append(np.column_stack([words.starts, words.stops]), len(words.data)),
        )
        word_lists = pa.LargeListArray.from_arrays(
            offsets(n_words), words_and_gaps.take(2 * _concat_ranges(starts, n_words))
        )
        return cls(spans, pc.binary_join(word_lists, _to_binary_scalar(b" "))), buckets

    @classmethod
    def unpacked(cls, spans: Sequence[bytes], strings: Sequence[bytes]) -> "SuperKmers":
        """Deserialize the ``spans`` and ``strings`` columns produced by ``parcels``."""
        decompressed = b"".join(map(zstandard.ZstdDecompressor().decompress, strings))
        lines = pc.split_pattern(
            pa.array([decompressed], pa.large_binary()), b"\n"
        ).flatten()
        return cls(np.frombuffer(b"".join(spans), SPAN_DTYPE), lines[:-1])

    def parcels(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialize to one row per ``bucket``, with ``spans`` as raw bytes and ``strings`` as compressed lines."""
        order = np.argsort(buckets, kind="stable")
        bounds = np.append(np.flatnonzero(is_run_start(buckets[order])), len(order))
        lines = pc.binary_join_element_wise(
            self.strings.take(order), _to_binary_scalar(b""), _to_binary_scalar(b"\n")
        )
        data = memoryview(lines.buffers()[2])
        byte_offsets = offsets(pc.binary_length(lines).to_numpy())[bounds]
        compress = zstandard.ZstdCompressor(level=1).compress
        strings = pa.array(
            (
                compress(data[start:stop])
                for start, stop in pairwise(byte_offsets.tolist())
            ),
            pa.binary(),
        )
        spans = _to_binary_array(
            self.spans[order].tobytes(), SPAN_DTYPE.itemsize * bounds
        ).cast(pa.binary())
        return pa.record_batch(
            {"bucket": buckets[order[bounds[:-1]]], "spans": spans, "strings": strings}
        )

    def take(self, indices: np.ndarray) -> "SuperKmers":
        """Select the super-k-mers at the given indices."""
        return SuperKmers(self.spans[indices], self.strings.take(indices))

    def extended(self, other: "SuperKmers") -> "SuperKmers":
        """Return these super-k-mers concatenated with ``other``."""
        return SuperKmers(
            np.concatenate([self.spans, other.spans]),
            pa.concat_arrays([self.strings, other.strings]),
        )

    def fold(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate whole super-k-mers across documents.

        Return the indices of those that still need a window-level check, and the spans of those that occur in full
        in an earlier document.
        """
        string_ids = self.strings.dictionary_encode().indices.to_numpy()
        doc_ranks = _rank_by_document(self.spans)
        order = np.lexsort((self.spans["start"], doc_ranks, string_ids))
        is_first = is_run_start(string_ids[order])
        doc_ranks = doc_ranks[order]
        in_later_doc = doc_ranks > doc_ranks[is_first][np.cumsum(is_first) - 1]
        is_distinct = (
            is_first
            | is_run_start(doc_ranks)
            | is_run_start(self.spans["start"][order])
        )
        return np.sort(order[is_distinct & ~in_later_doc]), _merge_adjacent_spans(
            self.spans[np.sort(order[is_distinct & in_later_doc])]
        )

    def repeats(self, window_words: int) -> np.ndarray:
        """Return the spans of windows that also occur in an earlier document within these super-k-mers."""
        words = pc.split_pattern(self.strings, b" ")
        bounds = words.offsets.to_numpy()
        n_windows = np.diff(bounds) - window_words + 1
        positions = _concat_ranges(bounds[:-1], n_windows)
        kmer_indices = np.repeat(np.arange(len(n_windows)), n_windows)
        order, counts = count_windows(
            words.flatten().dictionary_encode().indices.to_numpy(),
            positions,
            window_words,
        )
        doc_ranks = _rank_by_document(self.spans)[kmer_indices[order]]
        min_ranks = np.minimum.reduceat(doc_ranks, offsets(counts)[:-1])
        duplicates = np.sort(order[doc_ranks > np.repeat(min_ranks, counts)])
        spans = self.spans[kmer_indices[duplicates]]
        spans["start"] += positions[duplicates] - bounds[kmer_indices[duplicates]]
        spans["end"] = spans["start"] + window_words
        return _merge_adjacent_spans(spans)


def count_windows(
    words: np.ndarray, positions: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups identical windows at ``positions``, and the size of each group.

    Windows are sorted by hash and then verified word by word. A hash collision triggers a retry with a new seed.
    """
    for attempt in count():
        hashes = _window_hashes(words, positions, width, attempt)
        order = np.argsort(hashes)
        is_group_start = is_run_start(hashes[order])
        duplicates = np.flatnonzero(~is_group_start)
        current, previous = (
            positions[order[duplicates]],
            positions[order[duplicates - 1]],
        )
        if all(
            np.array_equal(words[current + i], words[previous + i])
            for i in range(width)
        ):
            return order, np.diff(np.flatnonzero(is_group_start), append=len(order))


def _window_hashes(
    words: np.ndarray, positions: np.ndarray, width: int, seed: int
) -> np.ndarray:
    hashes = np.full(len(positions), seed, np.uint64)
    for i in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 29
        hashes += words[i:][positions].astype(np.uint64)
    return hashes


def _rank_by_document(spans: np.ndarray) -> np.ndarray:
    """Return the dense rank of each span's document, ordered by ``id`` and ``digest``."""
    order = np.lexsort((spans["digest"], spans["id"]))
    ranks = np.empty(len(spans), np.int64)
    ranks[order] = np.cumsum(
        is_run_start(spans["id"][order]) | is_run_start(spans["digest"][order])
    )
    return ranks


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each span into the previous one if it starts within or directly after it in the same document."""
    previous, current = spans[:-1], spans[1:]
    is_group_start = is_run_start(spans["id"]) | is_run_start(spans["digest"])
    is_group_start[1:] |= (current["start"] < previous["start"]) | (
        current["start"] > previous["end"]
    )
    group_starts = np.flatnonzero(is_group_start)
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def _to_binary_array(data: bytes, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def _to_binary_scalar(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())
