"""Test that rolling form means on large tables are computed from sums of lagged rows, with identical results."""

import pytest

from matchform.features.modeling import modeling_table
from matchform.settings import SLICE_ROWS
from matchform.sources.landed import STORED_MATCHES
from tests.helpers import session_settings


@pytest.mark.parametrize("lagged", [False, True])
def test_form_means_are_identical_without_sliding_window_frames(
    spark, crowded_dir, capsys, lagged
):
    matches_df = STORED_MATCHES.read(spark, crowded_dir)
    expected = modeling_table(matches_df, lagged=lagged).collect()
    with session_settings(spark, {SLICE_ROWS.key: 24}):
        result_df = modeling_table(matches_df, lagged=lagged)
    result_df.explain()
    assert "avg(ppda" not in capsys.readouterr().out
    assert sorted(map(repr, result_df.collect())) == sorted(map(repr, expected))
