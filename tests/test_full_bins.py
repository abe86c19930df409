"""A bin that fits in a single task is sorted in one pass from binary-packed chunks."""

from unittest import mock

import numpy as np

from matchform.operators import narrowing
from matchform.operators.quantiles import exact_quantiles
from matchform.settings import GROUP_CELLS
from tests.helpers import session_settings, collect_tuples


def test_large_bin_within_task_limit_is_not_split(spark):
    df = spark.range(600_001).selectExpr("if(id < 300000, id - 1e9, id + 1e9) AS xg")
    with session_settings(spark, {GROUP_CELLS.key: 400_000}):
        with mock.patch.object(narrowing, "_split_bins", side_effect=AssertionError):
            quartiles = exact_quantiles(df, ["xg"])
    assert collect_tuples(quartiles) == [
        ("xg", 600_001, 0, 150_000 - 1e9, 300_000 + 1e9, 450_000 + 1e9)
    ]


def test_early_buffer_flush_preserves_all_values(monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_HELD_VALUES", 100)
    values = 1e9 + np.arange(2_000.0)
    blocks = (
        ((), block)
        for block in np.array_split(
            np.column_stack([np.full(2_000, np.nan), values]), 3
        )
    )
    chunks = narrowing._iter_range_chunks(
        {(): [(7, 1, values[5], values[1_500])]}, blocks
    )
    assert (
        np.frombuffer(b"".join(packed for _, packed in chunks)).tolist()
        == values[5:1_501].tolist()
    )
