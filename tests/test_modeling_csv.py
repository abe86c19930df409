"""Tests for training and diagnostics from a modeling CSV, using NumPy and pandas as the reference."""

import numpy as np
import pandas as pd
import pytest
from matchform.models.split import with_split
from matchform.models.trees import TreeSettings
from matchform.plans.inputs import build_modeling_from_csv_lines
from matchform.plans.models import train_from_modeling_csv
from matchform.plans.reports import diagnose_modeling_csv
from matchform.workspace import Workspace
from tests import brute_force
from tests.brute_force import mae, mse
from tests.helpers import collect_tuples


@pytest.fixture(scope="module")
def modeling(spark, small_dir):
    return with_split(
        build_modeling_from_csv_lines(Workspace.temporary(spark), small_dir),
        label="target_np_xg",
    ).toPandas()


def test_training_uses_selected_label(spark, small_dir, modeling):
    settings = TreeSettings(n_trees=5, n_stages=5)
    result = (
        train_from_modeling_csv(spark, small_dir, settings)
        .toPandas()
        .set_index("model")
    )
    label = modeling.target_np_xg
    is_train = modeling.split == "train"
    is_test = modeling.split == "test"
    features = brute_force.impute_and_scale(modeling, is_train)
    predictions = (
        brute_force.least_squares(features, label, is_train),
        label[is_train].mean(),
    )
    errors = [
        metric(prediction, label[is_test])
        for prediction in predictions
        for metric in (mse, mae)
    ]
    expected = [
        "target_np_xg",
        features.shape[1],
        is_train.sum(),
        is_test.sum(),
        *errors,
    ]
    assert len(result) == 6 and result.loc[
        "Linear Regression"
    ].tolist() == pytest.approx(expected)


def test_diagnostics_profile_every_column(spark, small_dir, modeling):
    pdf = modeling.drop(columns=["game_id", "league", "opponent", "split", "fold"])
    result = (
        diagnose_modeling_csv(spark, small_dir)
        .toPandas()
        .set_index("column_name")
        .loc[pdf.columns]
    )
    assert result.role.value_counts().to_dict() == {
        "feature": 59,
        "identifier": 3,
        "target": 2,
    }
    assert result.n_missing.tolist() == pdf.isna().sum().tolist()
    assert set(result.total_missing) == {pdf.isna().sum().sum()} and set(
        result.n_rows
    ) == {len(pdf)}
    correlations = pdf.select_dtypes("number").corrwith(pdf.target_xg).sort_index()
    np.testing.assert_allclose(result.r, correlations.reindex(pdf.columns), atol=1e-9)
    ranks = correlations.round(12).rank(method="first", ascending=False)
    np.testing.assert_array_equal(result.r_rank, ranks.reindex(pdf.columns))
    summary = (
        pdf.filter(like="xg").describe().T.drop(columns="count").reindex(pdf.columns)
    )
    np.testing.assert_allclose(result.loc[:, "mean":], summary, atol=1e-9)
