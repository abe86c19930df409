"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al. 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A text is represented by the mean
of its embeddings, which a softmax layer maps to class probabilities. Both layers are trained with stochastic gradient
descent (SGD): shards of the sample train in parallel, and their parameters are averaged after each pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.documents import with_struct_fields, text_bytes
from matchform.llm.labelled import sample_labelled_documents
from matchform.llm.staging import stage
from matchform.llm.text_arrays import (
    WHITESPACE_SPLIT_TABLE,
    BLOCK_BYTES,
    GOLDEN_RATIO_64,
    TokenizedBlock,
    make_text_udf,
)
from matchform.operators.arrow_tasks import register_pickle_by_value
from matchform.sources.scratch import scratch_scope

register_pickle_by_value(__name__)

N_CLASSES = 2

# Number of parameters per page when averaging across shards.
PARAMETER_PAGE_SIZE = 2**16


@dataclass(frozen=True)
class QualityModelConfig:
    """Model and training hyperparameters, independent of dataset and cluster size.

    Training uses at most ``max_docs`` labelled documents. In each of the ``passes``, each of the ``shards`` is loaded
    into a single task and trained for ``epochs_per_pass`` epochs.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    shortest_ngram: int = 2
    longest_ngram: int = 4
    max_docs: int = 20_000
    shards: int = 4
    passes: int = 3
    epochs_per_pass: int = 2
    learning_rate: float = 0.3
    seed: int = 42


def iter_subword_indices(
    text: bytes, word_hashes: np.ndarray, settings: QualityModelConfig
) -> Iterator[np.ndarray]:
    """Yield a text's embedding indices: word features first, then character n-grams in bounded-size chunks."""

    def hash_to_indices(hashes: np.ndarray) -> np.ndarray:
        return (hashes * GOLDEN_RATIO_64 >> (64 - settings.bucket_bits)).view(np.int64)

    # A constant feature keeps the mean defined for empty texts. All bigrams of a repeated word share one feature.
    yield hash_to_indices(
        np.concatenate(
            [np.ones(1, np.uint64), word_hashes, word_hashes[1:] - word_hashes[:-1]]
        )
    )
    padded = f" {text.decode(errors='replace')} "
    for start in range(0, len(padded), BLOCK_BYTES):
        chunk = padded[start : start + BLOCK_BYTES + settings.longest_ngram - 1]
        ngrams = chars = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        for length in range(2, settings.longest_ngram + 1):
            ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + chars[length - 1 :]
            if length >= settings.shortest_ngram:
                yield hash_to_indices(ngrams[:BLOCK_BYTES])


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with a numerically stable softmax."""
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()


class QualityModel:
    """An embedding table and an output layer, stored as two views of one flat parameter array."""

    def __init__(
        self, settings: QualityModelConfig, parameters: np.ndarray | None = None
    ):
        self.settings = settings
        self.parameters = parameters
        if parameters is None:
            self.parameters = np.zeros(
                (2**settings.bucket_bits + N_CLASSES) * settings.dimensions, np.float32
            )
            rng = np.random.default_rng(settings.seed)
            self.output[:] = rng.normal(0, settings.dimensions**-0.5, self.output.shape)

    @property
    def embeddings(self) -> np.ndarray:
        """The embedding matrix, with one row per hash bucket."""
        return self.parameters.reshape(-1, self.settings.dimensions)[:-N_CLASSES]

    @property
    def output(self) -> np.ndarray:
        """The output layer weights, with one row per class."""
        return self.parameters.reshape(-1, self.settings.dimensions)[-N_CLASSES:]

    def step(self, text: bytes, label: int, rate: float) -> None:
        """Apply one SGD update to the cross-entropy loss of a single example, with learning rate ``rate``."""
        index_chunks = list(
            iter_subword_indices(
                text,
                TokenizedBlock([text], WHITESPACE_SPLIT_TABLE).hashes,
                self.settings,
            )
        )
        indices, counts = np.unique(
            np.concatenate(index_chunks, dtype=np.int32), return_counts=True
        )
        weights = (counts / counts.sum()).astype(np.float32)
        vectors = self.embeddings.take(indices, axis=0)
        output = self.output
        hidden = weights @ vectors
        error = softmax(output @ hidden)
        error[label] -= 1
        # Normalize the update so that the change in the mean embedding does not depend on text length.
        self.embeddings[indices] = vectors - np.outer(
            weights / (weights @ weights), rate * error @ output
        )
        output -= rate * np.outer(error, hidden) / max(1.0, hidden @ hidden)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityModelConfig = QualityModelConfig(),
) -> QualityModel:
    """Train a quality model on the documents selected by ``sample_labelled_documents``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. If there are no usable labels, the returned model is
    untrained and scores every text 0.5.
    """
    sample = stage(
        sample_labelled_documents(docs, labels, settings.max_docs).select(
            text_bytes().alias("text"), "label"
        )
    )
    model = QualityModel(settings)
    n_shards = settings.shards
    if sample.isEmpty():
        return model
    sharded = sample.withColumn(
        "shard", F.pmod(F.xxhash64("text"), n_shards)
    ).repartition(4 * n_shards, "shard")
    for pass_index in range(settings.passes):
        model = _train_epoch(model, sharded, pass_index)
    return model


def _train_epoch(
    model: QualityModel, sharded: DataFrame, pass_index: int
) -> QualityModel:
    settings = model.settings
    broadcast_params = sharded.sparkSession.sparkContext.broadcast(model.parameters)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_model = QualityModel(settings, broadcast_params.value.copy())
        examples = sorted(zip(shard["text"].to_pylist(), shard["label"].to_pylist()))
        examples *= settings.epochs_per_pass
        for step, index in enumerate(
            np.random.default_rng([settings.seed, pass_index]).permutation(
                len(examples)
            )
        ):
            progress = (pass_index + step / len(examples)) / settings.passes
            local_model.step(*examples[index], settings.learning_rate * (1 - progress))
        pages = np.split(
            local_model.parameters,
            range(
                PARAMETER_PAGE_SIZE, len(local_model.parameters), PARAMETER_PAGE_SIZE
            ),
        )
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(pages)),
                "page": range(len(pages)),
                "values": pages,
            }
        )

    def average_page(shard_pages: pa.Table) -> pa.Table:
        values = np.stack(shard_pages.sort_by("shard")["values"].to_numpy()).mean(
            axis=0
        )
        return pa.table({"page": shard_pages["page"][:1], "values": [values]})

    trained_pages = sharded.groupBy("shard").applyInArrow(
        train_shard, "shard long, page long, values array<float>"
    )
    with scratch_scope():
        pages = stage(
            trained_pages.groupBy("page").applyInArrow(
                average_page, "page long, values array<float>"
            )
        ).toArrow()
    broadcast_params.destroy()
    return QualityModel(
        settings, np.concatenate(pages.sort_by("page")["values"].to_numpy())
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

    The score depends only on the full text, so duplicate rows get the same score and ids may be null. Null texts
    are scored as empty strings.
    """
    settings = model.settings
    # The output layer is linear, so apply it once to the embedding table instead of to each mean embedding.
    margins = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ (model.output[1] - model.output[0])
    )

    def score_batch(texts: list[bytes]) -> Iterator[tuple[float, int]]:
        tokens = TokenizedBlock(texts, WHITESPACE_SPLIT_TABLE)
        for text, (start, stop) in zip(texts, pairwise(tokens.bounds.tolist())):
            margin_sum = n_features = 0
            for indices in iter_subword_indices(
                text, tokens.hashes[start:stop], settings
            ):
                margin_sum = margin_sum + margins.value.take(indices).sum(
                    dtype=np.float64
                )
                n_features = n_features + len(indices)
            probability = 0.5 + 0.5 * math.tanh(margin_sum / n_features / 2)
            yield probability, int(probability >= threshold)

    return with_struct_fields(
        docs, make_text_udf(score_batch, "score double, predicted int")(text_bytes())
    )
