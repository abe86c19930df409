"""Test the quality and toxicity classifiers on held-out texts. The insults and their obfuscations are synthetic."""

import random
import re

import numpy as np
import pytest

from matchform.llm import deobfuscation as channel
from matchform.llm.deobfuscation import N_CONTEXTS, N_SYMBOLS, SYMBOL_TRANSLATION_TABLE
from matchform.llm.labelled import sample_labelled_documents
from matchform.llm.quality_classifier import (
    QualityModel,
    QualityModelConfig,
    fit_quality_model,
    score_quality,
    iter_subword_indices,
)
from matchform.llm.text_arrays import WHITESPACE_SPLIT_TABLE, TokenizedBlock
from matchform.llm.toxicity import fit_toxicity_model, score_toxicity
from matchform.sources.scratch import create_small_df
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_and_verify,
)

INSULTS = ("idiot", "stupid", "loser", "moron")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "l o s e r": "loser",
    "M.O.R.O.N": "moron",
    "stuuuuupid": "stupid",
    "l-0-s-3-r": "loser",
    "m000r0nnn": "moron",
    "stuupid": "stupid",
    "st upid": "stupid",
    "st.upid": "stupid",
    "i  d  i  o  t": "idiot",
}
BENIGN_PHRASES = ("in 1984,", "room 101", "wow!")


def create_labels_df(spark, labels):
    return create_small_df(spark, labels, "doc_id long, label int")


def generate_text_with_words(seed, extra_words):
    rng = random.Random(str(seed))
    words = generate_prose(seed, 4).split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (
            n,
            generate_text_with_words(
                n, random.Random(n).sample(INSULTS, 1 + n % 2) if n % 5 == 0 else []
            ),
        )
        for n in range(500)
    ]
    rows += [(n, generate_text_with_words(n, BENIGN_PHRASES)) for n in range(500, 520)]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (9000, 0),
        (9006, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        create_documents_df(spark, [*rows, *make_edge_case_rows()]),
        create_labels_df(spark, labels),
    )


def test_obfuscated_insults_are_restored_and_scored(spark, toxicity_model):
    toxic = {
        generate_text_with_words(obfuscated, [obfuscated]): insult
        for obfuscated, insult in OBFUSCATED_INSULTS.items()
    }
    clean = [
        generate_text_with_words(("clean", n), BENIGN_PHRASES[: n % 4])
        for n in range(40)
    ]
    rows = [*enumerate([*toxic, *clean]), *make_edge_case_rows()]
    for row in collect_and_verify(
        score_toxicity(create_documents_df(spark, rows), toxicity_model), rows
    ):
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7) == (
            row["text"] in toxic
        )
        if row["text"] in toxic:
            assert toxic[row["text"]] in row["restored_text"].split()
        elif row["text"] in clean:
            assert row["restored_text"] == row["text"].lower()


def reference_candidates(text):
    """Yield the (candidate, log probability) pairs for each character or run of spacers in the full text."""
    tokens = ["\n"] * 3 + re.findall(r"(?s)[ .\-_*]+|.", text.lower()) + ["\n"] * 3
    symbols = (SYMBOL_TRANSLATION_TABLE[min(ord(token[0]), 255)] for token in tokens)
    char_classes = "".join(
        " " if not symbol else "#" if symbol >= channel.DIGIT else "a"
        for symbol in symbols
    )
    for i, token in enumerate(tokens):
        candidates = [(token, 0.0)]
        if char_classes[i] == "#":
            before = char_classes[:i].rpartition(" ")[2]
            after = char_classes[i + 1 :].partition(" ")[0]
            if ("a" in before + after or not before + after) and (
                token != "!" or "a" in after
            ):
                candidates += [
                    (letter, channel.SUBSTITUTION_LOG_PROB)
                    for letter in channel.LEETSPEAK[token]
                ]
        if (
            token[0] in channel.SPACERS
            and " " not in char_classes[i - 1] + char_classes[i + 1]
        ):
            candidates.append(
                (
                    "",
                    (
                        channel.SPACING_LOG_PROB
                        if char_classes[i - 2] + char_classes[i + 2] == "  "
                        else channel.SPLIT_LOG_PROB
                    ),
                )
            )
        if char_classes[i] != " " and token == tokens[i - 1]:
            candidates.append(
                (
                    "",
                    (
                        channel.ELONGATION_LOG_PROB
                        if token == tokens[i - 2]
                        else channel.DOUBLING_LOG_PROB
                    ),
                )
            )
        yield candidates


def reference_viterbi(text, ngram_log_probs):
    """Return the most likely decodings, including ties, from a single Viterbi pass over all characters."""
    paths = {0: (0.0, {""})}
    for candidates in reference_candidates(text):
        next_paths = {}
        for candidate, log_prob in candidates:
            for state, (score, decodings) in paths.items():
                if candidate:
                    ngram = (
                        state * N_SYMBOLS
                        + SYMBOL_TRANSLATION_TABLE[min(ord(candidate[0]), 255)]
                    )
                    state, score = ngram % N_CONTEXTS, score + float(
                        ngram_log_probs[ngram]
                    )
                next_paths.setdefault(state, []).append(
                    (score + log_prob, {prefix + candidate for prefix in decodings})
                )
        best_scores = {
            state: max(score for score, _ in hypotheses)
            for state, hypotheses in next_paths.items()
        }
        paths = {
            state: (
                best,
                set().union(
                    *(
                        decodings
                        for score, decodings in next_paths[state]
                        if score > best - 1e-5
                    )
                ),
            )
            for state, best in best_scores.items()
        }
    return {decoded[3:-3] for decoded in paths[0][1]}


def test_decoding_matches_reference_viterbi(spark, toxicity_model):
    rng = random.Random(0)
    fragments = [*"kalomié😀  .-*,\n013!$", "ll", "ren", "idi", "ot", "St", "upid"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts += [
        generate_text_with_words(obfuscated, [obfuscated])
        for obfuscated in OBFUSCATED_INSULTS
    ]
    results = score_toxicity(
        create_documents_df(spark, enumerate(texts)), toxicity_model
    ).collect()
    for row in results:
        assert row.restored_text in reference_viterbi(
            row.text, toxicity_model.character_model
        )
        (features,) = toxicity_model.lexicon.signals([row.restored_text.encode()])
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-features @ toxicity_model.coefficients))
        )


def test_character_model_probabilities_sum_to_one_per_context(toxicity_model):
    np.testing.assert_allclose(
        np.exp(toxicity_model.character_model).reshape(-1, N_SYMBOLS).sum(axis=1),
        1,
        rtol=1e-4,
    )


def generate_mixed_quality_text(seed):
    """Generate prose, applying one of three corruptions when the seed is a multiple of four."""
    words = generate_prose(seed, 3 + seed % 7).split(" ")
    corruptions = [
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: " ".join([word] * 8),
    ]
    return " ".join(words if seed % 4 else map(corruptions[seed % 3], words))


def test_quality_model_is_accurate_and_independent_of_partitioning(spark):
    rows = [
        *((n, generate_mixed_quality_text(n)) for n in range(400)),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows)
    labels_df = create_labels_df(
        spark, [(n, int(n % 4 > 0)) for n in [*range(250), 9001]]
    )
    model = fit_quality_model(docs_df, labels_df)

    results = collect_and_verify(score_quality(docs_df, model), rows)

    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in results
    )
    assert all(
        row["predicted"] == (row["doc_id"] % 4 > 0)
        for row in results
        if row["doc_id"] in range(250, 400)
    )
    assert len({row["score"] for row in results if not row["text"]}) == 1
    assert np.array_equal(
        fit_quality_model(docs_df.repartition(3), labels_df).parameters,
        model.parameters,
    )
    expected_scores = [
        reference_probabilities(model, row["text"] or "")[1] for row in results
    ]
    np.testing.assert_allclose(
        [row["score"] for row in results], expected_scores, atol=1e-5
    )


def get_embedding_indices(text, config):
    return np.concatenate(
        list(
            iter_subword_indices(
                text.encode(),
                TokenizedBlock([text.encode()], WHITESPACE_SPLIT_TABLE).hashes,
                config,
            )
        )
    )


def reference_probabilities(model, text):
    exp_logits = np.exp(
        model.output
        @ model.embeddings[get_embedding_indices(text, model.settings)].mean(
            axis=0, dtype=float
        )
    )
    return exp_logits / exp_logits.sum()


def test_sgd_step_matches_numerical_gradient():
    config = QualityModelConfig(bucket_bits=4, dimensions=3)
    text = "a made up text"
    initial_params = np.random.default_rng(0).normal(0, 0.3, (16 + 2) * 3)

    def loss(parameters):
        return -np.log(
            reference_probabilities(QualityModel(config, parameters), text)[1]
        )

    gradient = (
        np.array(
            [
                loss(initial_params + delta) - loss(initial_params - delta)
                for delta in 1e-6 * np.eye(len(initial_params))
            ]
        )
        / 2e-6
    )
    model = QualityModel(config, initial_params.copy())
    model.step(text.encode(), 1, rate=0.1)
    frequencies = np.bincount(indices := get_embedding_indices(text, config)) / len(
        indices
    )
    learning_rates = np.append(
        np.full(16 * 3, 0.1 / (frequencies @ frequencies)), np.full(2 * 3, 0.1)
    )
    np.testing.assert_allclose(
        model.parameters, initial_params - learning_rates * gradient, atol=1e-7
    )


def test_sampling_respects_limit_and_resolves_conflicting_labels(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "b"),
            (3, "b"),
            (4, "b"),
            (5, None),
            (6, "c"),
            (7, "d"),
        ],
    )
    labels_df = create_labels_df(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, 0), (4, 1), (5, 0), (6, 7), (7, None), (8, 1)],
    )
    assert sorted(
        collect_tuples(sample_labelled_documents(docs_df, labels_df, 100))
    ) == [("", 0), ("a", 1), ("b", 0)]
    assert sample_labelled_documents(docs_df, labels_df, 1).count() == 1


def test_models_fit_on_empty_input_score_one_half(spark):
    empty_docs_df = create_documents_df(spark, [])
    empty_labels_df = create_labels_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, "some text")])
    quality_model = fit_quality_model(
        empty_docs_df, empty_labels_df, QualityModelConfig(bucket_bits=8)
    )
    for score_fn, model in (
        (score_quality, quality_model),
        (score_toxicity, fit_toxicity_model(empty_docs_df, empty_labels_df)),
    ):
        assert score_fn(empty_docs_df, model).collect() == []
        assert score_fn(single_doc_df, model).first().score == 0.5
