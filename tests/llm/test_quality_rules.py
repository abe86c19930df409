"""Test that counts match a reference implementation and that the label model recovers accuracies without labels."""

import random
import re
from collections import Counter

import pytest

from matchform.llm.quality_rules import (
    COUNT_COLUMNS,
    LabelModel,
    QualityRule,
    apply_quality_rules,
)
from tests.llm.corpora import (
    create_documents_df,
    generate_words,
    make_edge_case_rows,
    generate_prose,
    collect_and_verify,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_low_quality_texts(seed):
    """Generate deliberately corrupted synthetic texts."""
    words = generate_prose(seed).split()
    all_caps_text = " ".join(f"{word.upper()}!!" for word in words)
    return [
        " ".join(f"{word}###" for word in words),
        all_caps_text,
        " | ".join(generate_words(seed, 80)),
    ]


def test_counts_and_filter_decisions(spark, only_built_ins):
    clean_texts = [generate_prose(seed) for seed in range(40)]
    duplicate_lines_text = generate_prose("flaw", 6) + "\nMenu." * 5
    low_quality_texts = [
        text for seed in range(3) for text in generate_low_quality_texts(seed)
    ]
    repeated_words = generate_words("half", 15)
    other_words = generate_words("rest", 30)
    edge_cases = [
        "a b c a b c",
        "a a a a",
        "a b",
        "x\n\n \nx\nx \n<x>",
        " ".join(repeated_words * 2 + other_words),
        " ".join(repeated_words * 4),
    ]
    rows = [
        *enumerate(
            [*clean_texts, duplicate_lines_text, *low_quality_texts, *edge_cases]
        ),
        *make_edge_case_rows(),
    ]

    results = collect_and_verify(
        apply_quality_rules(
            create_documents_df(spark, rows).selectExpr("*", "'stale' AS kept")
        ),
        rows,
    )

    for row in results:
        counts = reference_counts(row["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 50 or 100 * counts[-1] > 50 * counts[0]
        )
        assert row["kept"] == (
            not row["base_failed"] and row["quality_probability"] >= 0.5
        )
    by_text = {row["text"]: row for row in results}
    assert all(by_text[text]["kept"] for text in clean_texts)
    assert not any(
        by_text[text]["kept"] or by_text[text]["base_failed"]
        for text in low_quality_texts
    )
    assert (
        by_text[duplicate_lines_text]["votes"]["duplicate_lines"] == -1
        and by_text[duplicate_lines_text]["kept"]
    )
    assert set(by_text[None]["votes"].values()) == {0}


def test_label_model_recovers_known_accuracies():
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.7, 0.6, 0.5)
    pattern_counts = Counter()
    for _ in range(50_000):
        true_label = 1 if rng.random() < 0.65 else -1
        votes = (
            0 if rng.random() < 0.3 else true_label if rng.random() < p else -true_label
            for p in accuracies
        )
        pattern_counts[tuple(votes)] += 1
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.65, *accuracies), abs=0.02
    )
    assert model.probability((1, 0, -1, -1, -1)) > 0.5


def test_empty_input(spark):
    assert (
        apply_quality_rules(create_documents_df(spark, []))
        .select("kept", *COUNT_COLUMNS)
        .collect()
        == []
    )


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError):
        apply_quality_rules(
            create_documents_df(spark, []),
            [QualityRule(f"rule_{i}") for i in range(13)],
        )
