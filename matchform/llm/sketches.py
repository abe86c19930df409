"""Shingling and MinHash signatures using fast similarity sketching (Dahlgaard, Knudsen and Thorup 2017)."""

from collections.abc import Sequence

import numpy as np
import xxhash

from matchform.llm.text_arrays import (
    WHITESPACE_SPLIT_TABLE,
    GOLDEN_RATIO_64,
    TokenizedBlock,
    mix64,
    sorted_distinct,
)
from matchform.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A signature value holds this many random low bits, with the hashing round number in the bits above them.
VALUE_BITS = 48
EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return sorted distinct shingle hashes per text. A text under ``width`` words has one shingle, or none if blank."""
    words = TokenizedBlock(texts, WHITESPACE_SPLIT_TABLE)
    shingles = words.shingles(width)
    bounds = words.bounds.tolist()

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return sorted_distinct(shingles[start : end - width + 1])
        return np.array(
            [xxhash.xxh3_64_intdigest(words.phrase(start, end))] if end > start else [],
            np.uint64,
        )

    return list(map(build_shingle_set, bounds, bounds[1:]))


def compute_minhash_signatures(sets: Sequence[np.ndarray], n_bins: int) -> np.ndarray:
    """Return ``n_bins`` values per set. Two sets match in a bin with probability equal to their Jaccard similarity.

    Each round hashes every element to a bin, and a bin keeps the minimum value from the earliest round that hits it.
    After ``n_bins`` random rounds, each further round assigns all elements to the next bin in sequence, so even a
    single-element set fills every bin. The fraction of matching bins satisfies Chernoff bounds.
    """
    signatures = np.full((len(sets), n_bins), EMPTY_BIN)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    next_round = 0
    while len(elements):
        # Later rounds cannot overwrite earlier ones, so several rounds can be batched.
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 2, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + (rounds + 1) * GOLDEN_RATIO_64)
        bins = np.where(
            rounds < n_bins, (hashes >> 32) * n_bins >> 32, rounds - n_bins
        ).view(np.int64)
        values = rounds << VALUE_BITS | hashes & (2**VALUE_BITS - 1)
        np.minimum.at(
            signatures.reshape(-1),
            (set_indices * n_bins + bins).ravel(),
            values.ravel(),
        )
        has_empty_bins = (signatures == EMPTY_BIN).any(axis=1)[set_indices]
        elements = elements[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        next_round = next_round + len(rounds)
    return signatures


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding with the band index to keep the bands distinct."""
    hashes = np.arange(n_bands, dtype=np.uint64)
    for values in np.hsplit(signatures, signatures.shape[1] // n_bands):
        hashes = mix64(hashes * GOLDEN_RATIO_64 + values)
    return hashes.view(np.int64)
