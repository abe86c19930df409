"""Tests for tree model reproducibility and for error handling when loading a saved model."""

from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel

from matchform.models.preprocessing import Design
from matchform.models.store import XgModel
from matchform.models.trees import TreeModels, TreeSettings
from matchform.plans.inputs import materialize_modeling_table
from tests.brute_force import KEY_COLUMNS, least_squares, mae, mse
from tests.helpers import assert_same_rows, session_settings

# Fewer trees than the jobs use, which only makes the accuracy bounds harder to meet.
SETTINGS = TreeSettings(n_trees=10, n_stages=20)


@pytest.fixture(scope="module")
def modeling(spark, small_dir):
    return materialize_modeling_table(spark, small_dir)


def test_loading_missing_model_raises_file_not_found(spark, tmp_path):
    (tmp_path / "half" / "model-1" / "pipeline").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="No saved model"):
        XgModel.load(spark, str(tmp_path / "absent"), str(tmp_path / "half"))


def test_tree_predictions_are_independent_of_parallelism(spark, medium_dir):
    modeling_df = materialize_modeling_table(spark, medium_dir)
    predictions = []
    for n_cores in (2, 5):
        parallelism_patch = mock.patch.object(
            SparkContext, "defaultParallelism", n_cores
        )
        with parallelism_patch, session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": n_cores}
        ):
            trees = TreeModels(
                Design.fit(modeling_df.repartition(n_cores)),
                TreeSettings(n_trees=3, n_stages=3),
            )
            assert trees.design.preprocessing.n_train > 10_000
            stages = [
                trees.assembler,
                trees.forest("forest"),
                trees.boosting("boosting"),
            ]
            predictions.append(
                PipelineModel(stages)
                .transform(trees.design.test)
                .select(*KEY_COLUMNS, "forest", "boosting")
            )
    assert_same_rows(*predictions)
