"""Test that quantiles over overlapping pools do not duplicate values in the shuffle."""

from matchform.operators import quantiles
from matchform.settings import GROUP_CELLS
from matchform.sources.scratch import create_small_df
from tests.helpers import session_settings, collect_tuples


def test_values_within_cell_limit_are_not_replicated_per_pool(spark, monkeypatch):
    df = spark.range(1_000).selectExpr("int(id DIV 100) AS season", "id AS xg")
    pools_df = create_small_df(
        spark,
        [(prior, season) for season in range(1, 11) for prior in range(season)],
        "season INT, forecast INT",
    )
    monkeypatch.setattr(quantiles, "_quantiles_by_sorting", None)
    with session_settings(spark, {GROUP_CELLS.key: 2_000}):
        medians_df = quantiles.exact_quantiles(
            df, ["xg"], ["season"], {"median": 0.5}, pools=pools_df
        )
    assert sorted(collect_tuples(medians_df)) == [
        (season, "xg", 100 * season, 0, 50 * season - 0.5) for season in range(1, 11)
    ]
