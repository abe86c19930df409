"""Run-length index (r-index) over one shard of texts (Gagie, Navarro and Prezza 2020; Boucher et al. 2021).

The Burrows-Wheeler transform (BWT) is run-length encoded. Duplicate texts only lengthen existing runs, so they do
not increase the index size. The suffix array is sampled at both ends of each run, which is enough to compute the
length of a match that crosses a run boundary.
"""

from collections.abc import Sequence

import numpy as np

from matchform.llm.text_arrays import read_uint64_windows, is_run_start, offsets
from matchform.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Suffix sorting packs two ranks and a position into a single 64-bit integer.
MAX_SYMBOLS = 2**21 - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of positive symbols by prefix doubling."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SYMBOLS} symbols")
    position_bits = size.bit_length()
    symbol_bits = int(symbols.max()).bit_length()
    prefix_length = (63 - position_bits) // symbol_bits
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = 0
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size)
    while len(rows):
        packed = np.sort(keys << position_bits | suffixes)
        suffix_array[rows] = suffixes = packed & (2**position_bits - 1)
        is_group_start = is_run_start(packed >> position_bits)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(rows * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = (
            group_ranks[tied] << position_bits
            | ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def compute_lcp_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length in bytes for each pair of positions, capped at the pair's limit."""
    chunks = read_uint64_windows(data)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(limits > 0)
    offset = 0
    while len(active_pairs):
        diff_bits = (
            chunks[left[active_pairs] + offset] ^ chunks[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active_pairs = active_pairs[(diff_bits == 0) & (limits[active_pairs] > offset)]
    return np.minimum(lengths, limits)


class RunLengthIndex:
    """Run-length BWT index of texts with given occurrence counts. Stores only a few integers per run and per text."""

    def __init__(self, texts: Sequence[bytes], copies: Sequence[int]):
        self._lengths = np.array([len(text) for text in texts])
        self.bounds = offsets(self._lengths + 1)
        ends = self.bounds[1:] - 1
        data = b"\0".join([*texts, b""])
        raw_bytes = np.frombuffer(data, np.uint8)
        symbols = (np.cumsum(np.bincount(raw_bytes) > 0) + 1)[raw_bytes]
        symbols[ends] = 1

        suffix_array = build_suffix_array(symbols)
        bwt = symbols.astype(np.uint16)[suffix_array - 1]
        row_offsets = offsets(np.repeat(copies, self._lengths + 1)[suffix_array])
        run_heads = np.flatnonzero(is_run_start(bwt))
        run_tails = np.append(run_heads[1:], len(suffix_array)) - 1
        self._run_rows = np.append(row_offsets[run_heads], row_offsets[-1])

        # The empty suffixes sort first, and the backward scan starts from their rows.
        self._end_rows = row_offsets[np.argsort(suffix_array[: len(texts)])]

        # LF mapping: prepending a run's symbol maps its rows, as one block, to the run's position in symbol order.
        lf_order = np.argsort(bwt[run_heads], kind="stable")
        self._targets = np.empty(len(run_heads), np.int64)
        self._targets[lf_order] = offsets(np.diff(self._run_rows)[lf_order])[:-1]

        # After mapping, a run's first row follows another run's last row; their suffix array samples give the LCP.
        upper = suffix_array[run_tails[lf_order[:-1]]] - 1
        lower = suffix_array[run_heads[lf_order[1:]]] - 1
        suffix_lengths = np.repeat(ends, self._lengths + 1) - np.arange(len(data))
        lcp_lengths = compute_lcp_lengths(
            data, upper, lower, np.minimum(suffix_lengths[upper], suffix_lengths[lower])
        )
        self._above, self._below = np.zeros((2, len(run_heads)), np.int32)
        self._above[lf_order[1:]] = self._below[lf_order[:-1]] = lcp_lengths

    def matching_statistics(self) -> np.ndarray:
        """Return, for each position, the length of the longest substring starting there that also occurs elsewhere.

        Positions of text ``i`` start at ``bounds[i]``. All texts are scanned backward in lockstep. A suffix's longest
        match is with the row directly above or below its own: within a run the match is extended by the symbol just
        read, and at a run boundary its length is looked up.
        """
        longest_first = np.argsort(-self._lengths)
        rows = self._end_rows[longest_first]
        positions = self.bounds[1:][longest_first] - 1
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self.bounds[-1], np.int32)
        active_counts = len(rows) - np.cumsum(np.bincount(self._lengths))
        for n_active in active_counts[:-1].tolist():
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = self._run_rows.searchsorted(rows, "right") - 1
            run_offsets = rows - self._run_rows[runs]
            lcp_above = np.where(
                run_offsets == 0, self._above[runs], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == self._run_rows[runs + 1],
                self._below[runs],
                lcp_below[:n_active] + 1,
            )
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
            rows = self._targets[runs] + run_offsets
        return match_lengths
