"""Deterministic Poisson bootstrap sampling, computed by hashing row keys so samples need not be stored."""

import math

import numpy as np

from matchform.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# CDF of Poisson(1), the distribution of the number of times a row appears in a bootstrap sample.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])

# Nearly all rows are drawn at most this many times, so a few comparisons are faster than a binary search.
MAX_COMMON_COUNT = 3

# The odd multiplier used in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bootstrap_counts(keys: np.ndarray, tree_index: int) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample.

    For a given tree, the count depends only on the row's key, so any task can recompute it.
    """
    hashes = keys ^ np.random.default_rng(tree_index).integers(2**64, dtype=np.uint64)
    for _ in range(3):
        hashes ^= hashes >> 32
        hashes *= HASH_MULTIPLIER
    uniform_draws = hashes * 2.0**-64
    counts = sum(
        (uniform_draws > bound).view(np.uint8)
        for bound in POISSON_CDF[:MAX_COMMON_COUNT]
    )
    tail_indices = np.flatnonzero(uniform_draws > POISSON_CDF[MAX_COMMON_COUNT])
    counts[tail_indices] = np.searchsorted(POISSON_CDF, uniform_draws[tail_indices])
    return counts.astype(float)
