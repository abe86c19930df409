"""The leakage comparison computes lags from the narrow team rows and cleans up all its scratch tables."""

from matchform.features.modeling import lag_features, modeling_table
from matchform.models import evaluation
from matchform.plans.models import leakage_comparison
from matchform.sources import scratch
from matchform.sources.landed import STORED_MATCHES
from tests.helpers import assert_same_rows


def test_metrics_match_lagged_table_and_scratch_is_cleaned_up(
    spark, crowded_dir, tmp_path, monkeypatch
):
    lagged_df = scratch.materialize(
        lag_features(modeling_table(STORED_MATCHES.read(spark, crowded_dir)))
    )
    expected_df = evaluation._evaluate_least_squares(
        lagged_df, "'lagged' AS feature_set"
    ).drop("train_mse")
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    assert_same_rows(
        leakage_comparison(spark, crowded_dir).filter("feature_set = 'lagged'"),
        expected_df,
    )
    assert not list(tmp_path.rglob("*.parquet"))
