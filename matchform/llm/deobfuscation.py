"""Normalize leetspeak, inserted spacing and repeated letters with a noisy-channel model.

Each observed character has a few candidate decodings, each with a channel probability. The Viterbi algorithm finds
the most likely sequence under the channel model and a character language model fitted on the corpus.
Texts are decoded in full. All paths converge after three consecutive unambiguous characters, so the segments
between those points are independent and thousands of them are decoded together with vectorized operations.
"""

import math
import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import text_bytes
from matchform.llm.text_arrays import (
    BLOCK_BYTES,
    is_run_start,
    offsets,
    iter_text_blocks,
)
from matchform.operators.arrow_tasks import Batches, register_pickle_by_value

register_pickle_by_value(__name__)

# Maps each leetspeak character to the letters it can replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SPACERS = " .-_*"

# Channel log probabilities, in order: a leetspeak substitution, spacers between single characters, spacers between
# longer word fragments, the first repetition of a character, and each further repetition.
SUBSTITUTION_LOG_PROB = math.log(0.1)
SPACING_LOG_PROB = math.log(0.3)
SPLIT_LOG_PROB = math.log(0.003)
DOUBLING_LOG_PROB = math.log(0.01)
ELONGATION_LOG_PROB = math.log(0.7)

# The model's alphabet is a to z, plus these four classes for all other characters.
BOUNDARY = 0
OTHER_LETTER = 27
DIGIT = 28
SIGN = 29
SYMBOL_BITS = 5
NGRAM_ORDER = 4
N_SYMBOLS = 2**SYMBOL_BITS
N_CONTEXTS = 2 ** (SYMBOL_BITS * (NGRAM_ORDER - 1))


def _encode_char(char: str) -> int:
    if not char.isascii():
        return OTHER_LETTER
    if char.isalpha():
        return string.ascii_lowercase.index(char.lower()) + 1
    return DIGIT if char.isdigit() else SIGN if char in LEETSPEAK else BOUNDARY


SYMBOL_TRANSLATION_TABLE = bytes(_encode_char(chr(code)) for code in range(256))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# A decoding is either a letter's symbol or one of these sentinels: keep the character, or delete it.
AS_WRITTEN, NOTHING = -1, -2

# Lookup tables for code points below 256: model symbol, spacer flag, and up to two leetspeak letters.
BYTE_TO_SYMBOL = np.frombuffer(SYMBOL_TRANSLATION_TABLE, np.uint8)
IS_SPACER = np.array([chr(code) in SPACERS for code in range(256)])
BYTE_TO_LEET_LETTERS = np.array(
    [
        list(map(_encode_char, LEETSPEAK.get(chr(code), "").ljust(2)))
        for code in range(256)
    ],
    np.uint8,
).T

TEXT_SEPARATOR = "\n" * (NGRAM_ORDER - 1)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model with Witten-Bell smoothing and return log P(symbol | context).

    Each task counts n-grams into a fixed-size table, and only the aggregated counts are collected to the driver.
    """

    def count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_CONTEXTS * N_SYMBOLS, np.int64)
        for block in iter_text_blocks(batches):
            data = b"".join(
                b" " * (NGRAM_ORDER - 1) + text for text in [*block, b""]
            ).translate(SYMBOL_TRANSLATION_TABLE, CONTINUATION_BYTES)
            for start in range(0, len(data), BLOCK_BYTES):
                symbols = np.frombuffer(
                    data[start : start + BLOCK_BYTES + NGRAM_ORDER - 1], np.uint8
                )
                ngrams = symbols.astype(np.int32)
                for offset in range(1, NGRAM_ORDER):
                    ngrams = ngrams[:-1] << SYMBOL_BITS | symbols[offset:]
                np.add.at(counts, ngrams, 1)
        observed_ngrams = np.flatnonzero(counts)
        yield pa.record_batch(
            [observed_ngrams, counts[observed_ngrams]], ["ngram", "count"]
        )

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_ngrams, "ngram long, count long"
    )
    total_counts = (
        partial_counts.groupBy("ngram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(N_CONTEXTS * N_SYMBOLS)
    counts[total_counts["ngram"].to_numpy()] = total_counts["count"].to_numpy()
    return (
        np.log(_smooth_witten_bell(counts.reshape((N_SYMBOLS,) * NGRAM_ORDER)))
        .astype(np.float32)
        .ravel()
    )


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Interpolate each context with the lower-order model, weighted by its number of distinct next symbols."""
    lower_order_probs = (
        _smooth_witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / N_SYMBOLS
    )
    n_distinct = np.maximum(1, np.count_nonzero(counts, axis=-1, keepdims=True))
    return (counts + n_distinct * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


class Lattice(NamedTuple):
    """Decoding lattice over the ambiguous characters of a text. A run of spacers counts as one character.

    Each character can be kept, replaced by one of two ``letters`` (0 means no candidate), or deleted with log
    probability ``skip``. ``before`` and ``after`` hold the three context symbols on either side. The first
    ``n_plain`` symbols of ``after`` are unambiguous.
    """

    starts: np.ndarray
    stops: np.ndarray
    symbols: np.ndarray
    letters: np.ndarray
    skip: np.ndarray
    before: np.ndarray
    after: np.ndarray
    n_plain: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray) -> "Lattice":
        """Build a lattice from code points, which must begin and end with ``TEXT_SEPARATOR``."""
        is_spacer = IS_SPACER.take(code_points, mode="clip")
        positions = np.flatnonzero(~is_spacer | is_run_start(is_spacer))
        code_points = code_points[positions]
        is_spacer = is_spacer[positions]
        symbols = BYTE_TO_SYMBOL.take(code_points, mode="clip")
        in_word = symbols != BOUNDARY
        is_leet = _find_leet_candidates(code_points, symbols)
        is_repeat = in_word & ~is_run_start(code_points)
        indices = np.flatnonzero(
            is_leet | is_repeat | is_spacer & np.roll(in_word, 1) & np.roll(in_word, -1)
        )

        spacer_log_probs = np.where(
            in_word[indices - 2] | in_word[indices + 2],
            SPLIT_LOG_PROB,
            SPACING_LOG_PROB,
        )
        repeat_log_probs = np.where(
            is_repeat[indices],
            np.where(is_repeat[indices - 1], ELONGATION_LOG_PROB, DOUBLING_LOG_PROB),
            -np.inf,
        )
        trigrams = symbols.astype(np.uint16)
        for offset in range(1, NGRAM_ORDER - 1):
            trigrams = trigrams[:-1] << SYMBOL_BITS | symbols[offset:]
        return cls(
            positions[indices],
            positions[indices + 1],
            symbols[indices],
            BYTE_TO_LEET_LETTERS.take(code_points[indices] * is_leet[indices], axis=1),
            np.where(is_spacer[indices], spacer_log_probs, repeat_log_probs),
            trigrams[indices - (NGRAM_ORDER - 1)],
            trigrams[indices + 1],
            np.minimum(np.diff(indices, append=len(code_points)) - 1, NGRAM_ORDER - 1),
        )


def _find_leet_candidates(code_points: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Flag leetspeak characters that stand alone or in a word with a letter, excluding numbers and trailing ``!``."""
    is_leet = symbols >= DIGIT
    starts, stops = np.flatnonzero(is_run_start(is_leet))[1:].reshape(-1, 2).T
    is_number = (
        (stops - starts > 1)
        & (symbols[starts - 1] == BOUNDARY)
        & (symbols[stops] == BOUNDARY)
    )
    leet_indices = np.flatnonzero(is_leet)
    is_trailing_exclamation = (code_points[leet_indices] == ord("!")) & np.repeat(
        symbols[stops] == BOUNDARY, stops - starts
    )
    is_leet[
        leet_indices[is_trailing_exclamation | np.repeat(is_number, stops - starts)]
    ] = False
    return is_leet


def viterbi(lattice: Lattice, log_probabilities: np.ndarray) -> np.ndarray:
    """Return the decoding of each lattice character along the most likely path.

    Each path tracks its next lattice position, its state (the last three symbols), its score and a backpointer to its
    latest edit. An edit is any decoding other than ``AS_WRITTEN`` and links to the previous edit.
    """
    is_segment_end = lattice.n_plain == NGRAM_ORDER - 1
    positions = np.flatnonzero(np.roll(is_segment_end, 1))
    states = lattice.before[positions].astype(np.int64)
    scores = np.zeros(len(positions))
    backpointers = np.full(len(positions), -1)
    edits = [np.zeros((3, 0), np.int64)]
    n_edits = 0
    final_backpointers = [backpointers[:0]]
    while len(positions):
        ngrams = states << SYMBOL_BITS | lattice.symbols[positions]
        branches = [
            (positions, ngrams, scores + log_probabilities[ngrams], backpointers)
        ]
        for (
            path_indices,
            decodings,
            next_states,
            score_deltas,
        ) in _generate_edit_transitions(lattice, positions, states, log_probabilities):
            edits.append(
                np.array(
                    [positions[path_indices], decodings, backpointers[path_indices]]
                )
            )
            branches.append(
                (
                    positions[path_indices],
                    next_states,
                    scores[path_indices] + score_deltas,
                    np.arange(n_edits, n_edits + len(path_indices)),
                )
            )
            n_edits += len(path_indices)
        positions, states, scores, backpointers = map(np.concatenate, zip(*branches))

        n_plain = lattice.n_plain[positions]
        lookahead = states * N_CONTEXTS | lattice.after[positions]
        for step in range(1, NGRAM_ORDER):
            ngrams = lookahead >> SYMBOL_BITS * (NGRAM_ORDER - 1 - step) & (
                N_CONTEXTS * N_SYMBOLS - 1
            )
            scores += log_probabilities[ngrams] * (step <= n_plain)
        states = lookahead >> SYMBOL_BITS * (NGRAM_ORDER - 1 - n_plain) & (
            N_CONTEXTS - 1
        )

        best = _argmax_by_key(positions * N_CONTEXTS | states, scores)
        is_done = is_segment_end[positions[best]]
        final_backpointers.append(backpointers[best[is_done]])
        best = best[~is_done]
        positions = positions[best] + 1
        states = states[best]
        scores = scores[best]
        backpointers = backpointers[best]

    (edit_positions, decodings, previous_edits), backpointers = np.hstack(
        edits
    ), np.concatenate(final_backpointers)
    best_path = np.full(len(is_segment_end), AS_WRITTEN)
    while len(backpointers := backpointers[backpointers >= 0]):
        best_path[edit_positions[backpointers]], backpointers = (
            decodings[backpointers],
            previous_edits[backpointers],
        )
    return best_path


def _generate_edit_transitions(
    lattice: Lattice,
    positions: np.ndarray,
    states: np.ndarray,
    log_probabilities: np.ndarray,
) -> Iterator[tuple]:
    """Yield the eligible path indices, decodings, next states and score deltas for each edit type."""
    skip_log_probs = lattice.skip[positions]
    path_indices = np.flatnonzero(skip_log_probs > -np.inf)
    yield path_indices, np.full(len(path_indices), NOTHING), states[
        path_indices
    ], skip_log_probs[path_indices]
    for letters in lattice.letters.take(positions, axis=1):
        if len(path_indices := np.flatnonzero(letters)):
            ngrams = states[path_indices] << SYMBOL_BITS | letters[path_indices]
            yield path_indices, letters[path_indices], ngrams, log_probabilities[
                ngrams
            ] + SUBSTITUTION_LOG_PROB


def _argmax_by_key(keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score for each key, taking the first on a tie."""
    order = np.argsort(keys, kind="stable")
    group_ids = np.cumsum(is_run_start(keys[order]))
    scores = scores[order]
    max_scores = np.full(group_ids[-1] + 1, -np.inf)
    np.maximum.at(max_scores, group_ids, scores)
    max_indices = np.flatnonzero(scores == max_scores[group_ids])
    return order[max_indices[is_run_start(group_ids[max_indices])]]


def deobfuscate_texts(texts: list[str], character_model: np.ndarray) -> list[bytes]:
    """Return the most likely deobfuscated form of each text as lowercase UTF-8."""
    lowercase_texts = pc.utf8_lower(pa.array(texts, pa.string())).to_pylist()
    code_points = np.frombuffer(
        TEXT_SEPARATOR.join(["", *lowercase_texts, ""]).encode("utf-32-le"), np.uint32
    ).copy()
    lattice = Lattice.of(code_points)
    decodings = viterbi(lattice, character_model)
    code_points[lattice.starts[decodings > 0]] = decodings[decodings > 0] + (
        ord("a") - 1
    )
    starts = lattice.starts[decodings == NOTHING]
    stops = lattice.stops[decodings == NOTHING]
    substituted_text = code_points.tobytes().decode("utf-32-le")
    decoded_text = "".join(
        substituted_text[start:stop]
        for start, stop in zip([0, *stops.tolist()], [*starts.tolist(), None])
    )
    text_offsets = offsets(
        [len(text) + len(TEXT_SEPARATOR) for text in lowercase_texts]
    )
    text_offsets -= offsets(stops - starts)[np.searchsorted(starts, text_offsets)]
    return [
        decoded_text[start + len(TEXT_SEPARATOR) : stop].encode()
        for start, stop in pairwise(text_offsets.tolist())
    ]
