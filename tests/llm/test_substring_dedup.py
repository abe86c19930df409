"""Test that partitioning by minimiser removes the same words as a brute-force lookup of all windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from matchform.llm import substring_dedup, super_kmers
from matchform.llm.documents import select_key_and_bytes
from matchform.llm.substring_dedup import remove_repeated_windows
from matchform.llm.super_kmers import (
    WHITESPACE_TO_SPACE_TABLE,
    BucketPartitioner,
    SuperKmers,
    count_windows,
)
from matchform.llm.text_arrays import TokenizedBlock
from tests.llm.corpora import (
    create_documents_df,
    generate_words,
    make_edge_case_rows,
    spans_to_tuples,
    phrase,
    collect_and_verify,
    find_consecutive_runs,
)


def seniority(row):
    digest = xxhash.xxh64_digest((row[1] or "").encode(), seed=42)
    return row[0] is None, row[0] or 0, int.from_bytes(digest, signed=True)


def reference_removed_positions(rows, width):
    seen, removed = set(), {}
    for row in sorted(set(rows), key=seniority):
        words = (row[1] or "").encode().split()
        windows = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        removed[row] = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
    return removed


def build_corpus():
    rng = random.Random(0)
    passage = generate_words("passage", 60)
    excerpts = [
        passage[start : start + rng.randint(11, 30)]
        for start in rng.choices(range(45), k=60)
    ]
    quotes = [rng.choice(" \t\n").join(words) for words in excerpts]
    texts = [
        f"{phrase(n, n % 9)} {quote}  {phrase(-n, 4)}" for n, quote in enumerate(quotes)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    texts += [phrase("copied", 40)] * 80 + [phrase("copied", 40).upper()]
    texts += [f"{phrase('own', 20)} " * 3, "x " * 500, "x " * 13]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -20), (None, " ".join(passage)), *make_edge_case_rows()]
    rng.shuffle(rows)
    return rows


def assert_matches_reference(df, rows, width):
    expected = reference_removed_positions(rows, width)
    for row in collect_and_verify(df, rows):
        words, removed = (row["text"] or "").encode().split(), expected[
            row["doc_id"], row["text"]
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert spans_to_tuples(row["removed_spans"]) == find_consecutive_runs(removed)
        assert row["kept_text"].encode() == b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


@pytest.mark.parametrize(
    "window_words, minimiser_words", [(13, 3), (13, 1), (5, 5), (1, 3)]
)
def test_matches_brute_force(spark, staged_plans, window_words, minimiser_words):
    rows = build_corpus()
    deduped_df = remove_repeated_windows(
        create_documents_df(spark, rows).repartition(5), window_words, minimiser_words
    )
    assert_matches_reference(deduped_df, rows, window_words)


def test_skew_handling_and_frequent_pre_aggregation_preserve_results(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(substring_dedup, "CROWDING", 1)
    monkeypatch.setattr(substring_dedup, "FOLD_BYTES", 1)
    rows = build_corpus()
    assert_matches_reference(
        remove_repeated_windows(create_documents_df(spark, rows).repartition(7)),
        rows,
        13,
    )


def to_arrow_table(texts):
    return pa.table(
        {
            "text": [text.encode() for text in texts],
            "id": range(len(texts)),
            "digest": [0] * len(texts),
        }
    )


def test_shuffle_amplification_is_about_3x_instead_of_13x():
    segments, _ = SuperKmers.cut(
        to_arrow_table([phrase(0, 20_000)]), BucketPartitioner(13, 3, 64)
    )
    n_words = segments.spans["end"] - segments.spans["start"]
    assert (n_words - 12).sum() == 20_000 - 12 and n_words.sum() < 3.2 * 20_000


def test_only_earliest_duplicate_is_shuffled():
    segments, _ = SuperKmers.cut(
        to_arrow_table([phrase(0, 100)] * 50), BucketPartitioner(13, 3, 64)
    )
    unresolved, duplicate_spans = segments.fold()
    assert set(segments.spans["id"][unresolved]) == {0}
    assert duplicate_spans.tolist() == [(doc_id, 0, 0, 100) for doc_id in range(1, 50)]


def test_phrase_shared_by_all_documents_does_not_skew_buckets(spark):
    candidates = TokenizedBlock(
        [phrase("common", 1000).encode()], WHITESPACE_TO_SPACE_TABLE
    )
    start = candidates.shingles(3)[:-2].argmin()
    minimiser = candidates.phrase(start, start + 3).decode()
    base_partitioner = BucketPartitioner(13, 3, 64)
    texts = [f"{phrase(n, 5)} {minimiser} {phrase(-n, 5)}" for n in range(4000)]
    skewed_buckets = substring_dedup._find_skewed_buckets(
        select_key_and_bytes(create_documents_df(spark, enumerate(texts))),
        base_partitioner,
    )
    before, after = (
        SuperKmers.cut(to_arrow_table(texts), partitioner)[1]
        for partitioner in (
            base_partitioner,
            base_partitioner._replace(crowded=skewed_buckets),
        )
    )
    assert (
        max(Counter(before).values()) > 3000
        and max(Counter(after).values()) < 2 * 4000 / 64
    )


def test_hash_collisions_do_not_merge_windows(monkeypatch):
    original_hash_fn = super_kmers._window_hashes
    monkeypatch.setattr(
        super_kmers,
        "_window_hashes",
        lambda *args: original_hash_fn(*args) * np.uint64(args[-1] > 0),
    )
    _, counts = count_windows(np.array([1, 2, 1, 2, 1, 3]), np.arange(5), 2)
    assert sorted(counts) == [1, 2, 2]


def test_invalid_utf8_is_preserved(spark):
    docs_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF200962') AS text")
    assert (
        remove_repeated_windows(docs_df).select(F.hex("kept_text")).first()[0]
        == "61FF2062"
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_input_without_full_window(spark, rows):
    assert_matches_reference(
        remove_repeated_windows(create_documents_df(spark, rows)), rows, 13
    )
