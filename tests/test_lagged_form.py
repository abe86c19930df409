"""Lagged features are computed from the narrow team rows, even when a skewed team is split into slices."""

from matchform.features import timeline
from matchform.features.modeling import (
    build_current_and_lagged_tables,
    lag_features,
    modeling_table,
)
from matchform.schema import MATCH_SCHEMA, METRIC_COLUMNS
from matchform.settings import SLICE_ROWS
from matchform.sources.scratch import materialize
from tests.helpers import assert_same_rows, session_settings


def test_only_narrow_rows_of_skewed_team_are_materialized(spark, monkeypatch):
    # The skewed team rarely plays at home, so its previous home match is several slices earlier.
    matches_df = spark.range(600).selectExpr(
        "id AS game_id",
        "'league' AS league",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(int(id DIV 2)) AS date",
        "if(id % 150 = 9, 'busy', concat('host ', id % 97)) AS home_team",
        "if(id % 2 = 0, 'busy', concat('guest ', id % 89)) AS away_team",
        *(
            f"nullif(pmod(hash(id, '{name}'), 9), 8) AS {name}"
            for name in METRIC_COLUMNS
        ),
    )
    matches_df = materialize(matches_df.to(MATCH_SCHEMA))
    expected_current = materialize(modeling_table(matches_df))
    expected_lagged = lag_features(expected_current).toArrow()
    materialized = []
    monkeypatch.setattr(
        timeline,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    with session_settings(spark, {SLICE_ROWS.key: 30}):
        current_df, lagged_df = build_current_and_lagged_tables(matches_df)
    assert_same_rows(current_df, expected_current, tolerance=0)
    assert_same_rows(lagged_df, expected_lagged, tolerance=0)
    assert [(df.count(), "rolling_xg_4" in df.columns) for df in materialized] == [
        (304, False)
    ]
