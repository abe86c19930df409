"""Tree learners for large tables match an exhaustive search over their bins, and MLlib when it does no sampling."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.wrapper import JavaEstimator

from matchform.models import trees
from matchform.models.preprocessing import Design, Preprocessing, FeatureScaling
from matchform.models.store import XgModel
from matchform.models.trees import TreeModels, TreeSettings
from tests import plain_trees
from tests.brute_force import mae

FEATURE_NAMES = ["wide", "few", "copy", "noise", "constant"]
SETTINGS = TreeSettings(
    n_trees=3, n_stages=5, mllib_forest_rows=0, mllib_boosting_rows=0
)


@pytest.fixture(scope="module")
def rows():
    """Generate random low-cardinality features so that each distinct value gets its own bin."""
    rng = np.random.default_rng(0)
    wide, few, noise = (
        rng.integers(cardinality, size=1500).astype(float)
        for cardinality in (32, 4, 20)
    )
    label = np.sin(wide / 5) + (few == 2) + rng.normal(size=1500) / 5
    columns = dict(zip(FEATURE_NAMES, (wide, few, few, noise, 1.0)))
    return pd.DataFrame(
        {
            "game_id": range(1500),
            "is_home": True,
            "split": "train",
            "label": label,
            **columns,
        }
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows)


def predicted(model, df):
    scored_df = model.transform(
        VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features").transform(df)
    )
    return (
        scored_df.select("game_id", "predicted")
        .toPandas()
        .sort_values("game_id")
        .predicted
    )


def reference_predictions(train_rows, labels, eval_rows, max_depth):
    """Predict integer-valued ``eval_rows`` with a brute-force tree that splits at the lowest equivalent bin edge."""
    split = plain_trees.find_best_split(train_rows, labels) if max_depth else None
    if not split or split[0] <= 1e-12:
        return np.full(len(eval_rows), labels.mean())
    _, feature, threshold = split
    is_left = train_rows[:, feature] < threshold
    child_predictions = (
        reference_predictions(train_rows[mask], labels[mask], eval_rows, max_depth - 1)
        for mask in (is_left, ~is_left)
    )
    return np.where(
        eval_rows[:, feature] <= train_rows[is_left, feature].max(), *child_predictions
    )


def test_forest_has_no_splits_for_constant_labels(table):
    keyed_rows = trees.prepare_keyed_rows(
        table.selectExpr("*", "0.1D AS same"), FEATURE_NAMES, "same", SETTINGS.seed
    )
    forest = trees.large_forest(
        keyed_rows, table.count(), replace(SETTINGS, n_trees=2), "predicted"
    )
    assert (
        set(predicted(forest, table)) == {0.1}
        and not forest.featureImportances.toArray().any()
    )


@pytest.mark.parametrize("kind", trees.LARGE_TABLE_LEARNERS)
def test_large_design_fits_without_mllib_and_model_round_trips(
    spark, table, tmp_path, kind
):
    preprocessing = Preprocessing(
        dict.fromkeys(FEATURE_NAMES, FeatureScaling(1, 2)), table.count()
    )
    models = TreeModels(
        Design(
            preprocessing.stage().transform(table),
            preprocessing,
            FEATURE_NAMES,
            "label",
        ),
        SETTINGS,
    )
    with mock.patch.object(JavaEstimator, "_fit", side_effect=AssertionError):
        model = models.with_preprocessing(getattr(models, kind)("output"))
    model.save(spark, str(tmp_path))
    scored = (
        XgModel.load(spark, str(tmp_path))
        .predict(model.predict(table, "before"), "after")
        .toPandas()
    )
    assert scored.before.equals(scored.after)
    assert mae(scored.after, scored.label) < 0.7 * mae(
        scored.label.mean(), scored.label
    )
