"""NumPy text processing for Spark tasks: cache-sized blocks, tokenization and 64-bit hashing."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matchform.operators.arrow_tasks import Batches, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 256 * 1024
SPACE_BYTE = ord(" ")

# Words up to this length use vectorized hashing, eight bytes at a time; longer words are hashed individually.
SHORT_WORD_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], dtype=np.uint64)


def _build_normalization_table(is_separator: Callable[[bytes], bool]) -> bytes:
    return b"".join(
        b" " if is_separator(byte) else byte.lower()
        for byte in (bytes([n]) for n in range(256))
    )


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_normalization_table(bytes.isspace)
PUNCTUATION_SPLIT_TABLE = _build_normalization_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def read_uint64_windows(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[is_run_start(values)]


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``BLOCK_BYTES`` of a column, so working memory is independent of the batch size."""
    block_ids = offsets(pc.binary_length(texts).to_numpy())[:-1] // BLOCK_BYTES
    for start, stop in pairwise([*np.flatnonzero(is_run_start(block_ids)), len(texts)]):
        yield slice(start, stop)


class _PickleByValueWrapper:
    """Unpickles as the wrapped value. Uses cloudpickle so classes from registered modules are pickled by value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size without requiring this package to be installed on the executors."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


def iter_text_blocks(batches: Batches) -> Iterator[list]:
    """Yield the first column of each batch as one list per block."""
    for batch in batches:
        yield from (
            batch[0][block_slice].to_pylist()
            for block_slice in iter_block_slices(batch[0])
        )


def make_text_udf(
    block_fn: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``block_fn`` on each block, passing one list per input column.

    The first column must contain non-null texts.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def map_blocks(*columns: pa.Array) -> pa.Array:
        blocks = (
            [column[block_slice].to_pylist() for column in columns]
            for block_slice in iter_block_slices(columns[0])
        )
        results = (pa.array(list(block_fn(*block)), arrow_type) for block in blocks)
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    return F.arrow_udf(map_blocks, data_type)


def count_hashes(
    texts_df: DataFrame, hash_fn: Callable[[list[bytes]], Iterable[np.ndarray]]
) -> DataFrame:
    """Apply ``hash_fn`` to each block of a single-column text DataFrame and return the ``count`` per ``hash``."""

    def count_per_block(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            for hashes in hash_fn(block):
                yield pa.record_batch(
                    list(np.unique(hashes.view(np.int64), return_counts=True)),
                    ["hash", "count"],
                )

    return (
        texts_df.mapInArrow(count_per_block, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )


class TokenizedBlock:
    """The words of a block of texts, in order, each with its byte range in ``data``, hash and text index."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join([b"", *texts, b""]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != SPACE_BYTE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.stops = word_boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        chunks = read_uint64_windows(self.data)
        lengths = self.stops - self.starts
        hashes = mix64(
            (lengths.view(np.uint64) * GOLDEN_RATIO_64)
            ^ (chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            chunk = (
                chunks[self.starts[pending] + byte_offset]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.stops[index]]
            )
        return hashes

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word. A text's last shingles extend past its end."""
        combined = self.hashes.copy()
        for shift in range(1, width):
            combined *= GOLDEN_RATIO_64
            combined[:-shift] += self.hashes[shift:]
        return mix64(combined)

    def fit(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Filter to the start positions where a window of ``width`` words fits within a single text."""
        return positions[positions + width <= self.bounds[self.owners[positions] + 1]]

    def phrase(self, start: int, stop: int) -> bytes:
        """Join the words at positions ``[start, stop)`` with single spaces."""
        return b" ".join(
            filter(
                None, self.data[self.starts[start] : self.stops[stop - 1]].split(b" ")
            )
        )


class HashFilter:
    """A fixed-size, single-hash Bloom filter with no false negatives and few false positives."""

    def __init__(self, hashes: np.ndarray, n_slots: int):
        self._mask = n_slots - 1
        self._bits = np.zeros(max(1, n_slots // 8), np.uint8)
        slots = hashes.view(np.int64) & self._mask
        np.bitwise_or.at(self._bits, slots >> 3, (1 << (slots & 7)).astype(np.uint8))

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        slots = hashes.view(np.int64) & self._mask
        slot_bytes = self._bits[slots >> 3]
        candidates = np.flatnonzero(slot_bytes != 0)
        return candidates[(slot_bytes[candidates] >> (slots[candidates] & 7)) & 1 == 1]
