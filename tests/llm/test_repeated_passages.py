"""Test the run-length index and the sharded search against brute-force window counting."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchform.llm.repeated_passages import (
    compute_fragment_arrays,
    remove_repeated_passages,
)
from matchform.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    spans_to_tuples,
    phrase,
    generate_prose,
    collect_and_verify,
    find_consecutive_runs,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababababab"]), max_size=14
).map(b"".join)


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.tuples(REPETITIVE_BYTES, st.integers(1, 3)), min_size=1, max_size=4))
def test_matching_statistics_match_brute_force(weighted_texts):
    index = RunLengthIndex(*zip(*weighted_texts))
    statistics = index.matching_statistics()
    suffixes = Counter(
        text[pos:]
        for text, n_copies in weighted_texts
        for pos in range(len(text))
        for _ in range(n_copies)
    )
    for (text, _), text_start in zip(weighted_texts, index.bounds):
        for pos in range(len(text)):
            other_suffixes = suffixes - Counter([text[pos:]])
            assert statistics[text_start + pos] == max(
                (len(commonprefix([text[pos:], suffix])) for suffix in other_suffixes),
                default=0,
            )


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=4), st.integers(1, 16))
def test_each_window_is_in_exactly_one_fragment_with_consistent_anchor(
    texts, n_choices
):
    windows, anchors = [], {}
    for text_index, start, length, anchor, _, is_periodic in zip(
        *compute_fragment_arrays(texts, 24, n_choices)
    ):
        positions = range(start, start + length - 23)
        assert is_periodic or len(
            {texts[text_index][pos : pos + 24] for pos in positions}
        ) == len(positions)
        for pos in positions:
            windows.append((text_index, pos))
            assert (
                anchors.setdefault(texts[text_index][pos : pos + 24], anchor) == anchor
            )
    assert windows == [
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - 23)
    ]


@pytest.mark.parametrize("min_bytes, shard_bytes", [(200, 128 * 1024), (48, 400)])
def test_matches_brute_force(spark, staged_plans, min_bytes, shard_bytes):
    rng = random.Random(0)
    shared_text = "".join(random.Random(1).choices("abcdefgh", k=400))
    texts = [
        f"1{shared_text[:200]}1",
        f"2{shared_text[:200]}2",
        f"3{shared_text[201:]}3",
        f"4{shared_text[201:]}4",
        "z" * 201,
        "y" * 200,
        f"é{phrase('cut', 40)}ä",
        f"ũ{phrase('cut', 40)}ö",
        f"{phrase('own', 40)} / {phrase('own', 40)}",
        generate_prose("long", 4000)[-300:],
        *(
            phrase(n, 3) + shared_text[5:45] + "".join(rng.choices("01", k=12))
            for n in range(150)
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[pos : pos + min_bytes]
        for data in encoded
        for pos in range(len(data) - min_bytes + 1)
    )

    for row in collect_and_verify(
        remove_repeated_passages(
            create_documents_df(spark, rows), min_bytes, shard_bytes
        ),
        rows,
    ):
        data = (row["text"] or "").encode()
        starts = [
            pos
            for pos in range(len(data))
            if window_counts[data[pos : pos + min_bytes]] > 1
        ]
        removed = {pos + offset for pos in starts for offset in range(min_bytes)}
        assert (row["n_bytes"], row["n_removed"]) == (len(data), len(removed))
        assert spans_to_tuples(row["removed_spans"]) == find_consecutive_runs(removed)
        assert row["kept_bytes"] == bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )


def test_empty_input(spark):
    assert (
        remove_repeated_passages(create_documents_df(spark, []))
        .select("kept_bytes")
        .collect()
        == []
    )
