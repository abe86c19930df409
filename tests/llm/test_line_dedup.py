"""Test that the filtered join removes the same lines as a brute-force comparison against all earlier lines."""

import random
import re
from collections import Counter

import pytest

from matchform.llm.line_arrays import array_summaries
from matchform.llm.line_dedup import (
    MAX_PAIRED_SET_SIZE,
    deduplicate_lines,
    build_probe_and_index,
)
from matchform.llm.line_summaries import built_in_summaries
from matchform.llm.staging import stage
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_words,
    make_edge_case_rows,
    phrase,
)


def reference_dedup(rows, min_percent):
    seen_sets, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        kept_lines, n_lines, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            overlaps = (
                (len(words & other), len(words) + len(other)) for other in seen_sets
            )
            is_removed = bool(words) and any(
                100 * n >= min_percent * (total - n) for n, total in overlaps
            )
            kept_lines += [] if is_removed else [line]
            n_lines = n_lines + bool(words)
            n_removed = n_removed + is_removed
            seen_sets.append(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            n_lines,
            n_removed,
        )
    return Counter(results[row] for row in rows)


def build_corpus():
    rng = random.Random(0)
    small_vocab = generate_words("few", 13)
    template = generate_words("template", 30)

    def make_variant(doc_id):
        words = list(template)
        for pos in rng.sample(range(30), rng.choice([1, 1, 1, 2, 3])):
            words[pos] = f"{pos}#{doc_id}"
        return " ".join(words)

    def make_small_vocab_line():
        return rng.choice([" ", "\t", "  "]).join(
            rng.choices(small_vocab, k=rng.randint(0, 14))
        )

    texts = [
        "\n".join(
            [
                make_small_vocab_line(),
                make_variant(doc_id),
                make_small_vocab_line(),
                "All rights reserved.",
            ]
        )
        for doc_id in range(200)
    ]
    texts += [
        "a b c d\n\n \na b c d e\na b c d e f\r\n\nA B C D",
        phrase(0, 9000),
        phrase(0, 9000) + " more",
    ]
    rows = [*enumerate(texts), (None, "a b c d\nlast of all"), *make_edge_case_rows()]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "min_percent, counter_bits, joins", [(80, 21, None), (55, 3, "no_broadcast")]
)
def test_matches_brute_force(
    spark, request, staged_plans, only_built_ins, min_percent, counter_bits, joins
):
    if joins:
        request.getfixturevalue(joins)
    rows = build_corpus()
    deduped_df = deduplicate_lines(
        create_documents_df(spark, rows), min_percent, counter_bits
    )
    results = collect_tuples(deduped_df)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_removed_lines",
    ]
    assert {row[2:-2] for row in results} == {CONFLICTING_COLUMNS}
    assert Counter(row[:2] + row[-2:] for row in results) == reference_dedup(
        rows, min_percent
    )
    assert not any(
        re.search(r"Subquery \S+ \S+ AS classes", plan) for plan in staged_plans
    )


def test_array_summaries_match_brute_force(spark):
    rows = build_corpus()
    deduped_df = deduplicate_lines(
        create_documents_df(spark, rows).repartition(8, "text"),
        summarize=array_summaries,
    )
    assert Counter(
        row[:2] + row[-2:] for row in collect_tuples(deduped_df)
    ) == reference_dedup(rows, 80)


def make_near_threshold_texts(min_percent):
    """Yield two-line texts whose overlap is at the threshold or one word short. Unshared words are rarer and sort first."""
    for larger in (
        1,
        2,
        3,
        4,
        9,
        10,
        27,
        MAX_PAIRED_SET_SIZE - 1,
        MAX_PAIRED_SET_SIZE,
        MAX_PAIRED_SET_SIZE + 1,
        MAX_PAIRED_SET_SIZE + 20,
    ):
        for smaller in {
            larger,
            min(larger, MAX_PAIRED_SET_SIZE),
            -(-min_percent * larger // 100),
        }:
            min_overlap = -(-min_percent * (larger + smaller) // (100 + min_percent))
            for n_shared in (min_overlap - 1, min_overlap):
                case = f"{larger}/{smaller}/{n_shared}"
                yield "\n".join(
                    " ".join(
                        f"{case}:{pos}{'' if pos < n_shared else side}"
                        for pos in range(size)
                    )
                    for side, size in (("a", larger), ("b", smaller))
                )


@pytest.mark.parametrize(
    "min_percent, summarize", [(80, array_summaries), (30, built_in_summaries)]
)
def test_token_pair_join_has_no_false_negatives(
    spark, staged_plans, min_percent, summarize
):
    rows = [*build_corpus(), *enumerate(make_near_threshold_texts(min_percent), 1000)]
    deduped_df = deduplicate_lines(
        create_documents_df(spark, rows),
        min_percent,
        summarize=summarize,
        common_token=2,
    )
    assert Counter(
        row[:2] + row[-2:] for row in collect_tuples(deduped_df)
    ) == reference_dedup(rows, min_percent)


def test_candidates_per_line_stay_bounded_as_corpus_outgrows_vocabulary(spark):
    def count_candidates_per_line(n_lines, common_token):
        text_expr = "concat_ws(' ', transform(sequence(1, 12), place -> string(pmod(xxhash64(id, place), 3000)))) AS text"
        sets_df = stage(
            built_in_summaries(
                spark.range(n_lines).selectExpr("id AS key", text_expr), 80, 2**12
            )
        )
        probe_df, index_df = build_probe_and_index(
            sets_df, sets_df.select("set_id").limit(1), 80, common_token
        )
        return probe_df.join(index_df, "token").count() / n_lines

    paired_candidates = count_candidates_per_line(32_000, common_token=16)
    assert paired_candidates < 1.25 * count_candidates_per_line(2_000, common_token=16)
    assert (
        paired_candidates < count_candidates_per_line(32_000, common_token=10**6) / 20
    )


@pytest.mark.parametrize("summarize", [built_in_summaries, array_summaries])
def test_null_and_blank_texts_have_no_summaries(spark, summarize):
    texts_df = create_documents_df(spark, [(1, None), (2, " \n")]).selectExpr(
        "doc_id AS key", "text"
    )
    assert summarize(texts_df, 80, 8).isEmpty()


def test_empty_input(spark):
    assert (
        deduplicate_lines(create_documents_df(spark, []))
        .select("n_removed_lines")
        .collect()
        == []
    )
