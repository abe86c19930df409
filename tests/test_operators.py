"""Test that the skew-safe operators match their standard equivalents exactly and distribute hot keys."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from matchform.operators.hot_keys import KeySample
from matchform.operators.known_by import point_in_time_join
from matchform.operators.lookup import lookup_join
from matchform.operators.ordered import SLICE_COL, OrderedGroups, TrailingAggregate
from matchform.operators.quantiles import exact_quantiles
from matchform.settings import BROADCAST_BYTES, SLICE_ROWS
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    collect_tuples,
)


@pytest.fixture(scope="module")
def events(spark):
    """Build skewed events: a third share a key, a sixth have a null key, many tie on time, and few are flagged rare."""
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(
                ["hot", "hot", None, *(f"cold {rng.randrange(40)}" for _ in range(3))]
            ),
            "time": rng.choice([50, rng.randrange(100)]),
            "id": row_id,
            "known": rng.randrange(100),
            "rare": rng.random() < 0.04,
            "value": rng.choice([None, rng.random(), rng.random()]),
        }
        for row_id in range(900)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.mark.parametrize("slice_rows", [2, 40])
def test_sliced_windows_match_unsliced_windows(spark, events, slice_rows):
    aggregates = {
        "mean": TrailingAggregate("avg(value)", 4),
        "long": TrailingAggregate("count(value)", 70),
        "in_lane": TrailingAggregate("sum(value)", 3, skip=1, lane=("rare",)),
    }
    with session_settings(spark, {SLICE_ROWS.key: slice_rows}):
        sliced = OrderedGroups.of(events, ["key"], ["time", "id"])
    unsliced = OrderedGroups(["key"], ["time", "id"], hot=None)
    assert sliced.hot
    assert_same_rows(
        sliced.trailing(events, aggregates), unsliced.trailing(events, aggregates)
    )
    assert_same_rows(
        sliced.number(events, "place", "size"), unsliced.number(events, "place", "size")
    )


def test_hot_key_is_sliced_even_when_all_timestamps_tie(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "0 AS time", "id"
    )
    with session_settings(spark, {SLICE_ROWS.key: 1_000}):
        groups = OrderedGroups.of(df, ["key"], ["time", "id"])
    slice_sizes = groups.split(df, reach=3).groupBy("key", SLICE_COL).count().toPandas()
    assert (
        slice_sizes["count"].max() < 2_500
        and slice_sizes["count"].sum() < 60_000 + 3 * 30
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert (
        KeySample(
            spark.range(200_000).selectExpr("id % 1000 AS key"), ["key"]
        ).hot_keys()
        is None
    )


def test_trailing_aggregate_rejects_empty_window():
    with pytest.raises(ValueError, match="at least one row"):
        TrailingAggregate("avg(value)", 0)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(events, small_tasks, no_broadcast, how):
    lookup_df = (
        events.where("key != 'cold 1'").groupBy("key").agg(F.max("id").alias("last_id"))
    )
    result_df = lookup_join(events, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(result_df)
    assert_same_rows(result_df, events.join(lookup_df, "key", how))


def test_lookup_is_broadcast_only_within_size_threshold(spark, events):
    def get_join_plan(payload):
        return get_physical_plan(
            lookup_join(
                events, spark.range(2).selectExpr("id", f"{payload} AS payload"), ["id"]
            )
        )

    with session_settings(spark, {BROADCAST_BYTES.key: 10_000}):
        assert "BroadcastHashJoin" in get_join_plan("'short'")
        assert "BroadcastHashJoin" not in get_join_plan(
            "array(struct(repeat('x', 6000)))"
        )


@pytest.mark.parametrize("page_rows", [5, 1_000])
def test_point_in_time_join_respects_event_and_arrival_time(events, page_rows):
    probes_df = events.selectExpr(
        "key", "id AS probe", "time AS at", "known DIV (1 + id % 8) AS asked"
    )
    id_and_time_cols = ("probe", "at", "asked"), ("id", "time", "known")
    result_df = point_in_time_join(
        probes_df, events, ["key"], *id_and_time_cols, ["id"], 3, page_rows
    )
    history = sorted(
        events.where("key IS NOT NULL").collect(), key=lambda row: (row.time, row.id)
    )
    expected = [
        (probe_id, row.id)
        for key, probe_id, event_time, as_of in probes_df.collect()
        for row in [
            row
            for row in history
            if row.key == key and row.time < event_time and row.known <= as_of
        ][-3:]
    ]
    assert sorted(collect_tuples(result_df)) == sorted(expected)


@pytest.fixture(scope="module")
def awkward():
    """Build numeric edge cases that break naive binning and summation, in one large group and two small ones."""
    rng = np.random.default_rng(3)
    n = 3_000
    return pd.DataFrame(
        {
            "part": ["large"] * (n - 21) + ["small"] * 20 + ["single"],
            "plain": rng.normal(size=n),
            "gaps": np.where(rng.random(n) < 0.4, np.nan, rng.normal(size=n)),
            "ties": rng.integers(-1, 3, n) * 1.0,
            "offset": 1e9 + rng.normal(size=n),
            "scales": 10.0 ** rng.integers(3, 40, n) * rng.random(n),
            "odd": rng.choice([np.inf, -np.inf, np.nan, -0.0, 0.0, 5e-324, 1.0], n),
            "constant": 0.1,
            "empty": np.nan,
        }
    )


def to_spark_df(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def group_finite_values(pdf):
    return pdf.replace([np.inf, -np.inf], np.nan).groupby("part")


@pytest.mark.parametrize("fill", [False, True])
def test_exact_quantiles_of_large_and_small_groups(
    spark, awkward, fill, no_broadcast, small_tasks
):
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "most": 0.99,
        "highest": 1.0,
    }
    columns = list(awkward.columns[1:])
    result = exact_quantiles(
        to_spark_df(spark, awkward), columns, ["part"], probabilities, fill
    ).collect()
    assert len(result) == 3 * len(columns)
    for row in result:
        values = group_finite_values(awkward).get_group(row.part)[row.column_name]
        assert (row.n_values, row.n_missing) == (values.count(), values.isna().sum())
        if not values.count():
            assert row[-5:] == (None,) * 5
            continue
        expected = (values.fillna(values.median()) if fill else values).quantile(
            list(probabilities.values())
        )
        np.testing.assert_allclose(
            row[-5:], expected, rtol=1e-12, atol=1e-300, err_msg=str(row)
        )
