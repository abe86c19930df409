"""Test source mixing: Poisson-distributed copy counts, target source proportions and deterministic ordering."""

import math
from collections import Counter, defaultdict
from functools import reduce
from itertools import accumulate, count
from struct import pack, unpack

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from matchform.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from matchform.llm.queries import mixed_sources
from matchform.sources.scratch import create_small_df
from tests.helpers import session_settings, collect_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
)


def create_multi_source_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(doc_id, "ten chars.", source) for doc_id, source in enumerate(sources)]
    return create_small_df(spark, rows, "doc_id long, text string, source string")


def reference_poisson_quantile(mean, uniform):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > uniform)


def chain_xxhash64(*values):
    return reduce(lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42)


def test_poisson_quantile_matches_reference_inverse_cdf(spark):
    cases = [
        (mean, u)
        for mean in (0.01, 1.0, 7.5, 3000.0)
        for u in (1e-6, 0.2, 0.5, 0.9, 0.999999)
    ]
    cases_df = create_small_df(spark, cases, "mean double, u double")
    for mean, u, quantile in cases_df.select(
        "*", poisson_quantile(F.col("mean"), F.col("u"))
    ).collect():
        assert quantile == reference_poisson_quantile(mean, u)


def test_mixed_sources_matches_reference(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    sizes = Counter()
    expected = []
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"])
    rates = {
        source: sizes.total() / size**0.5 / sum(map(math.sqrt, sizes.values()))
        for source, size in sizes.items()
    }
    for doc in docs:
        doc_hash = chain_xxhash64(
            pack("<i", 42),
            pack("<q", doc["doc_id"]),
            pack("<Q", chain_xxhash64(doc["text"].encode())),
        )
        for copy_index in range(
            reference_poisson_quantile(rates[doc["source"]], (doc_hash >> 11) / 2**53)
        ):
            (shuffle_key,) = unpack(
                "<q",
                pack(
                    "<Q", chain_xxhash64(pack("<Q", doc_hash), pack("<q", copy_index))
                ),
            )
            expected.append((*doc.values(), copy_index, shuffle_key))
    assert collect_tuples(mixed_sources(spark, small_dir)) == sorted(
        expected, key=lambda row: row[-1]
    )


def test_sampling_rates_are_temperature_scaled(spark):
    rates_df = compute_sampling_rates(
        create_multi_source_df(spark, {"large": 90, "small": 10}), temperature=2
    )
    assert dict(collect_tuples(rates_df.select("source", "rate"))) == pytest.approx(
        {"large": 75 / 90, "small": 2.5}
    )


@pytest.mark.parametrize("unit", [1e-30, 1e30])
def test_weights_are_scale_invariant(spark, unit):
    rates_df = compute_sampling_rates(
        create_multi_source_df(spark, {"large": 90, "small": 10}),
        {"large": unit, "small": 3 * unit, "absent": 1},
    )
    assert dict(collect_tuples(rates_df.select("source", "share"))) == pytest.approx(
        {"large": 0.25, "small": 0.75}
    )


def test_low_temperature_does_not_overflow(spark):
    rates_df = compute_sampling_rates(
        create_multi_source_df(spark, {"large": 100, "small": 50}), temperature=0.1
    )
    assert dict(collect_tuples(rates_df.select("source", "share"))) == pytest.approx(
        {"large": 1024 / 1025, "small": 1 / 1025}
    )


def test_mix_matches_weights_and_has_deterministic_order(spark, either_join):
    docs_df = create_multi_source_df(
        spark, {"hot": 9000, None: 1000, "tiny": 1, "unwanted": 500}
    )
    weights = {"hot": 1, None: 2, "tiny": 1, "absent": 5}
    mixed_rows = collect_tuples(mix_sources(docs_df, weights))

    shares = {
        source: n / 10_501
        for source, n in Counter(row[2] for row in mixed_rows).items()
    }
    assert shares == pytest.approx({"hot": 0.25, None: 0.5, "tiny": 0.25}, abs=0.02)
    copies_by_doc = defaultdict(list)
    for doc_id, _, _, copy_index, _ in mixed_rows:
        copies_by_doc[doc_id].append(copy_index)
    assert all(
        sorted(indices) == list(range(len(indices)))
        for indices in copies_by_doc.values()
    )
    assert sum(row[2] is None for row in mixed_rows[:1000]) == pytest.approx(
        500, abs=60
    )
    assert collect_tuples(mix_sources(docs_df.repartition(5), weights)) == mixed_rows
    assert collect_tuples(mix_sources(docs_df, weights, seed=1)) != mixed_rows


def test_edge_case_rows_are_copied_unchanged(spark):
    rows = make_edge_case_rows()
    source_expr = "if(doc_id = 1, 'no text', NULL) AS source"
    docs_df = create_documents_df(spark, [*rows, (1, None)]).selectExpr(
        "*", source_expr, "0 AS copy"
    )
    mixed_df = mix_sources(docs_df, epochs=30)
    assert mixed_df.columns == [*docs_df.columns, "shuffle_key"]
    assert {row[:-3] for row in collect_tuples(mixed_df)} == {
        (*row, *CONFLICTING_COLUMNS) for row in rows
    }


def test_heavily_duplicated_row_is_spread_across_sort_partitions(spark):
    docs_df = spark.range(8000, numPartitions=8).selectExpr(
        "1L AS doc_id", "'ten chars.' AS text", "'web' AS source"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        assignments = collect_tuples(
            mix_sources(docs_df, epochs=4).select("copy", F.spark_partition_id())
        )
    assert set(Counter(copy_index for copy_index, _ in assignments).values()) == {8000}
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values()) <= 2000
    )


def test_empty_input(spark):
    assert mix_sources(create_multi_source_df(spark, {})).collect() == []


@pytest.mark.parametrize("weight", [-1, math.inf, math.nan])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError):
        mix_sources(create_multi_source_df(spark, {}), {"a": weight})
