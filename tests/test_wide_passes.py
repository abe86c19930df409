"""Tests that wide-table operations process columns in bulk, in compiled code and in bounded-size chunks."""

from matchform.operators import narrowing
from matchform.operators.arrow_tasks import select_keys_and_values
from matchform.operators.quantiles import VALUES_PER_CHUNK, exact_quantiles
from matchform.session import (
    JIT_METHOD_BYTES,
    HUGE_METHOD_LIMIT_KEY,
    configure_for_wide_tables,
)
from tests.helpers import count_shuffled_rows, collect_tuples


def test_values_are_packed_into_one_array_column(spark):
    df = select_keys_and_values(spark.range(1), ["id"], ["id + 1", "NULL", "3"])
    assert collect_tuples(df) == [(0, [1.0, None, 3.0])]


def test_partial_histograms_aggregate_values_into_bins(spark, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_OPEN_HISTOGRAMS", 1)
    df = spark.range(0, 1_000, numPartitions=1).selectExpr("id", "id % 2 AS part")
    bins = narrowing._build_partial_histograms(
        select_keys_and_values(df, ["part"], ["1e9 + id", "NULL"]), ["part"]
    )
    assert sorted(collect_tuples(bins.drop("_bin"))) == [
        (0, 0, 500, 1e9, 1e9 + 998),
        (0, 1, 500, None, None),
        (1, 0, 500, 1e9 + 1, 1e9 + 999),
        (1, 1, 500, None, None),
    ]


def test_huge_method_limit_is_set_only_when_not_configured(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(HUGE_METHOD_LIMIT_KEY, "20000")
    for session in (default_session, custom_session):
        configure_for_wide_tables(session)
    assert [
        session.conf.get(HUGE_METHOD_LIMIT_KEY)
        for session in (default_session, custom_session)
    ] == [JIT_METHOD_BYTES, "20000"]


def test_exact_quantiles_shuffles_large_column_in_bounded_chunks(spark):
    quartiles = exact_quantiles(
        spark.range(40_001).selectExpr("'league' AS league", "id AS xg"),
        ["xg"],
        ["league"],
    )
    assert collect_tuples(quartiles) == [
        ("league", "xg", 40_001, 0, 10_000, 20_000, 30_000)
    ]
    assert count_shuffled_rows(quartiles) >= 40_001 / VALUES_PER_CHUNK
