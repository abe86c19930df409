"""Evaluate every model training query on held-out rows, using the same settings as the jobs."""

from unittest import mock

import numpy as np
import pytest
from matchform.models.trees import TreeModels
from matchform.plans import models, predictions
from tests import brute_force
from tests.brute_force import KEY_COLUMNS, mae, mse


@pytest.fixture(scope="module", autouse=True)
def shared_fits():
    """Cache fitted models across this module's queries, since the same data and settings produce the same trees."""

    def memoize(fit):
        cache = {}

        def cached_fit(tree_models, prediction_col):
            key = (
                tree_models.settings,
                tree_models.design.label,
                repr(tree_models.design.preprocessing),
            )
            if key not in cache:
                cache[key] = fit(tree_models, prediction_col)
            return cache[key].copy().setPredictionCol(prediction_col)

        return cached_fit

    cached_methods = {
        "forest": memoize(TreeModels.forest),
        "boosting": memoize(TreeModels.boosting),
    }
    with mock.patch.multiple(TreeModels, **cached_methods):
        yield


@pytest.fixture(scope="module")
def rows(small_dir):
    return brute_force.load_table_with_splits(small_dir)


@pytest.fixture(scope="module")
def errors(spark, small_dir):
    return index_by_unique_key(
        models.train_models(spark, small_dir),
        "n_train",
        "n_test",
        "mse",
        "mae",
        key="model",
    )


@pytest.fixture(scope="module")
def answers(spark, medium_dir):
    return predictions.predict_fixtures(spark, medium_dir)


def index_by_unique_key(df, *expected_columns, key=KEY_COLUMNS):
    """Convert to pandas indexed by ``key``, asserting key uniqueness and, if given, the exact non-key columns."""
    pdf = df.toPandas().set_index(key).sort_index()
    assert pdf.index.is_unique and (
        not expected_columns or tuple(pdf.columns) == expected_columns
    )
    return pdf


def test_both_tree_models_rank_xg_features_highest(spark, small_dir):
    for _, importances in (
        models.feature_importance(spark, small_dir).toPandas().groupby("model")
    ):
        top_features = importances.sort_values("importance_rank").feature.tolist()[:5]
        assert "xg" in top_features[0] and "relative_xg" in top_features
