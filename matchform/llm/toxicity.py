"""Toxicity scoring of deobfuscated text.

A lexicon is learned from the labels: words and prefixes that occur in toxic texts far more often than text length
explains. A logistic regression then maps a text's top term weights and their density to a probability. It is trained
on leave-one-out features, which exclude each text's own label from the lexicon counts to prevent target leakage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.deobfuscation import fit_character_model, deobfuscate_texts
from matchform.llm.documents import with_struct_fields
from matchform.llm.labelled import sample_labelled_documents
from matchform.llm.staging import stage
from matchform.llm.text_arrays import (
    PUNCTUATION_SPLIT_TABLE,
    LOW_BYTE_MASKS,
    HashFilter,
    TokenizedBlock,
    broadcast,
    read_uint64_windows,
    is_run_start,
    mix64,
    sorted_distinct,
    make_text_udf,
)
from matchform.operators.arrow_tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Byte lengths of the prefixes stored in the lexicon alongside whole words, to cover inflected forms.
STEM_LENGTHS = (4, 5, 6, 7, 8)

# A term's toxic rate is estimated this many standard errors below the observed rate (Wilson lower bound).
WILSON_Z_SCORE = 2.5

# A text's features are its top N term weights, the term weight density and an intercept.
N_TOP_TERMS = 3
N_FEATURES = N_TOP_TERMS + 2

FILTER_SLOTS = 2**23
L2_PENALTY = 0.1
NEWTON_STEPS = 25


def compute_term_weights(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log odds ratio of each term's Wilson lower bound to ``base_rate``, floored at 0."""
    total = n_toxic + n_clean
    margin = WILSON_Z_SCORE * np.sqrt(
        n_toxic * n_clean / np.maximum(total, 1) + WILSON_Z_SCORE**2 / 4
    )
    toxic_rate = np.maximum(
        (n_toxic + WILSON_Z_SCORE**2 / 2 - margin) / (total + WILSON_Z_SCORE**2),
        base_rate,
    )
    return np.log(toxic_rate * (1 - base_rate) / ((1 - toxic_rate) * base_rate))


def iter_term_hashes(words: TokenizedBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and hashes of all whole words, then of their prefixes for each stem length."""
    yield np.arange(len(words.hashes)), words.hashes
    prefixes = read_uint64_windows(words.data)[words.starts]
    lengths = words.stops - words.starts
    for length in STEM_LENGTHS:
        positions = np.flatnonzero(lengths >= length)
        yield positions, mix64(prefixes[positions] & LOW_BYTE_MASKS[length])


class Lexicon:
    """Terms with their toxic and clean document frequencies. ``base_rate`` is the toxic rate over all terms."""

    def __init__(self, entries: pa.Table, base_rate: float):
        entries = entries.sort_by("term")
        self._terms, self._n_toxic, self._n_clean = (
            entries[c].to_numpy() for c in ("term", "n_toxic", "n_clean")
        )
        self._toxic_share = base_rate
        self._filter = HashFilter(self._terms, FILTER_SLOTS)

    def signals(
        self, texts: list[bytes], leave_out_labels: list[int] | None = None
    ) -> np.ndarray:
        """Return a feature row per text. With ``leave_out_labels``, exclude each text from its own term counts."""
        words = TokenizedBlock(texts, PUNCTUATION_SPLIT_TABLE)
        weights = np.zeros(len(words.hashes))
        for positions, hashes in iter_term_hashes(words):
            positions, term_indices = self._find(positions, hashes.view(np.int64))
            n_toxic = self._n_toxic[term_indices]
            n_clean = self._n_clean[term_indices]
            if leave_out_labels is not None:
                labels = np.array(leave_out_labels)[words.owners[positions]]
                n_toxic = n_toxic - labels
                n_clean = n_clean - (1 - labels)
            weights[positions] = np.maximum(
                weights[positions],
                compute_term_weights(n_toxic, n_clean, self._toxic_share),
            )

        features = np.zeros((len(texts), N_FEATURES))
        hits = np.flatnonzero(weights > 0)
        features[:, -1] = 1
        squared_weight_sums = np.bincount(
            words.owners[hits], weights[hits] ** 2, len(texts)
        )
        features[:, -2] = np.log1p(
            100 * squared_weight_sums / np.maximum(words.counts, 1)
        )
        hits = hits[
            np.lexsort((words.hashes[hits], -weights[hits], words.owners[hits]))
        ]
        hits = hits[is_run_start(words.owners[hits]) | is_run_start(words.hashes[hits])]
        text_indices = words.owners[hits]
        ranks = np.arange(len(hits)) - np.searchsorted(text_indices, text_indices)
        is_top_term = ranks < N_TOP_TERMS
        features[text_indices[is_top_term], ranks[is_top_term]] = weights[
            hits[is_top_term]
        ]
        return features

    def _find(
        self, positions: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = self._filter.admitted(hashes)
        term_indices = np.minimum(
            np.searchsorted(self._terms, hashes[candidates]), len(self._terms) - 1
        )
        is_match = self._terms[term_indices] == hashes[candidates]
        return positions[candidates[is_match]], term_indices[is_match]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size is bounded by the alphabet and by the labelled sample."""

    character_model: np.ndarray
    lexicon: Lexicon
    coefficients: np.ndarray


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 30_000
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels`` (``doc_id`` and a 0/1 ``label``).

    Training uses at most ``max_docs`` documents, selected by ``sample_labelled_documents``. The lexicon keeps every
    sampled term that can have a positive weight. If there are no usable labels, every text scores 0.5.
    """
    character_model = fit_character_model(docs)
    character_model_bc = broadcast(docs.sparkSession, character_model)
    deobfuscate_udf = make_text_udf(
        lambda texts: deobfuscate_texts(texts, character_model_bc.value), "binary"
    )
    sample_df = stage(
        sample_labelled_documents(docs, labels, max_docs).withColumn(
            "text", deobfuscate_udf("text")
        )
    )
    lexicon = _fit_lexicon_weights(sample_df)
    lexicon_bc = broadcast(docs.sparkSession, lexicon)
    features_udf = make_text_udf(
        lambda texts, text_labels: lexicon_bc.value.signals(texts, text_labels),
        "array<double>",
    )
    examples = sample_df.select(
        F.array_append(features_udf("text", "label"), F.col("label").cast("double"))
    ).toArrow()
    matrix = (
        examples[0].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES + 1)
    )
    matrix = matrix[np.lexsort(matrix.T)]
    return ToxicityModel(
        character_model, lexicon, _fit_logistic(matrix[:, :-1], matrix[:, -1])
    )


def _fit_lexicon_weights(sample_df: DataFrame) -> Lexicon:
    def extract_distinct_terms(texts: list[bytes]) -> Iterator[np.ndarray]:
        words = TokenizedBlock(texts, PUNCTUATION_SPLIT_TABLE)
        hashes_by_type = [
            np.split(hashes, np.searchsorted(positions, words.bounds[1:-1]))
            for positions, hashes in iter_term_hashes(words)
        ]
        return (
            sorted_distinct(np.concatenate(text_hashes)).view(np.int64)
            for text_hashes in zip(*hashes_by_type)
        )

    terms_df = sample_df.select(
        "label",
        F.explode(make_text_udf(extract_distinct_terms, "array<long>")("text")).alias(
            "term"
        ),
    )
    counts_df = stage(
        terms_df.groupBy("term").agg(
            F.expr("sum(label) AS n_toxic"), F.expr("sum(1 - label) AS n_clean")
        )
    )
    base_rate = counts_df.selectExpr(
        "coalesce((sum(n_toxic) + 1) / (sum(n_toxic + n_clean) + 2), 0.5D)"
    ).first()[0]

    def compute_weights(n_toxic: pa.Array, n_clean: pa.Array) -> pa.Array:
        return pa.array(
            compute_term_weights(n_toxic.to_numpy(), n_clean.to_numpy(), base_rate)
        )

    # Subtract one clean text to get the highest weight a term can reach under leave-one-out.
    max_weight = F.arrow_udf(compute_weights, "double")(
        "n_toxic", F.expr("greatest(n_clean - 1, 0)")
    )
    return Lexicon(
        counts_df.filter("n_toxic > 1").filter(max_weight > 0).toArrow(), base_rate
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(N_FEATURES)
    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + L2_PENALTY * np.eye(N_FEATURES)
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - L2_PENALTY * coefficients
        )
        coefficients += step / max(1.0, np.abs(step).max() / 2)
    return coefficients


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``restored_text``, ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text, so duplicate rows get the same score and ids may be null. A null text
    is scored as an empty string.
    """
    lexicon_bc = broadcast(docs.sparkSession, model.lexicon)
    coefficients = model.coefficients
    character_model_bc = broadcast(docs.sparkSession, model.character_model)

    def score_block(texts: list[str]) -> Iterator[tuple[bytes, float, int]]:
        deobfuscated = deobfuscate_texts(texts, character_model_bc.value)
        probabilities = _sigmoid(
            (lexicon_bc.value.signals(deobfuscated) * coefficients).sum(axis=1)
        )
        return zip(
            deobfuscated,
            probabilities.tolist(),
            (probabilities >= threshold).astype(int).tolist(),
        )

    score_udf = make_text_udf(
        score_block, "restored_text string, score double, predicted int"
    )
    return with_struct_fields(
        docs, score_udf(F.expr("make_valid_utf8(coalesce(text, ''))"))
    )
