"""Test that the prefix-filtered join matches a brute-force comparison of every window at every position."""

import random
import re

import pytest

from matchform.llm.decontamination import find_contamination
from matchform.sources.scratch import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    generate_words,
    make_edge_case_rows,
    spans_to_tuples,
    phrase,
    generate_prose,
    collect_and_verify,
    find_consecutive_runs,
)


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(text, items):
    words = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        width = min(len(item), 13)
        windows = {
            tuple(item[pos : pos + width]) for pos in range(len(item) - width + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + width]) in windows:
                hit_positions.update(range(pos, pos + width))
                item_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, item_ids - {None}))


def create_items_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("tuning", [{}, {"shingle_words": 2, "filter_slots": 1024}])
def test_matches_brute_force(spark, staged_plans, tuning):
    rng = random.Random(0)
    item_words = generate_words("item", 30)
    items = [
        (10, " ".join(item_words)),
        *[(9, " ".join(item_words[5:20]))] * 2,
        (3, "Short, item"),
        (4, "Élan"),
    ]
    items += [
        (5, ""),
        (6, None),
        (7, "?!"),
        (None, "nameless thing"),
        (8, "x y " * 9),
        (2, generate_prose("long", 4000)[-150:]),
    ]
    texts = [
        "-".join(item_words[:13]).replace("k", "K"),
        " ".join(item_words[:12]),
        " ".join(item_words[12:] + item_words),
        " ".join(reversed(item_words)),
        " ".join(item_words[:13]) + " " + phrase(1, 247),
        " ".join(item_words[:13]) + " " + phrase(2, 248),
        "a SHORT item_short",
        "item élan Élan, a nameless thing",
        *(
            " ".join(rng.choices(["x y", "x y", "x y", "y", "x"], k=20))
            for _ in range(40)
        ),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[2]), *make_edge_case_rows()]

    results = collect_and_verify(
        find_contamination(
            create_documents_df(spark, rows), create_items_df(spark, items), **tuning
        ),
        rows,
    )

    for row in results:
        n_words, hit_positions, item_ids = reference_overlap(row["text"], items)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert spans_to_tuples(row["hit_spans"]) == find_consecutive_runs(hit_positions)
        assert row["contaminated"] == (
            bool(hit_positions) and 20 * len(hit_positions) >= n_words
        )
    contaminated_by_id = {row["doc_id"]: row["contaminated"] for row in results}
    assert [contaminated_by_id[doc_id] for doc_id in range(6)] == [
        True,
        False,
        True,
        False,
        True,
        False,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "two words")]), create_items_df(spark, [])
    )
    assert tuple(
        result_df.select("n_words", "n_hit", "item_ids", "contaminated").first()
    ) == (2, 0, [], False)


def test_empty_input(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_items_df(spark, [(1, "an item")])
        ).collect()
        == []
    )
