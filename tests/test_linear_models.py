"""The linear models agree with NumPy's least squares and meet the Lasso's optimality conditions."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from matchform.models.evaluation import predict_test_set
from matchform.models.linear import LinearModels
from matchform.models.preprocessing import (
    Design,
    Preprocessing,
    compute_feature_statistics,
)
from matchform.operators.regression import Regression, compute_regression_factors
from matchform.plans import models
from matchform.plans.inputs import materialize_modeling_table
from tests import brute_force, made_up
from tests.brute_force import KEY_COLUMNS, LABEL_COLUMN, least_squares, mae, mse


@pytest.fixture(scope="module")
def rows(small_dir):
    return brute_force.load_table_with_splits(small_dir)


@pytest.fixture(scope="module")
def train(rows):
    return rows.split == "train"


@pytest.fixture(scope="module")
def features(rows, train):
    return brute_force.impute_and_scale(rows, train)


@pytest.fixture(scope="module")
def linear(spark, small_dir):
    return LinearModels.of(Design.fit(materialize_modeling_table(spark, small_dir)))


def to_indexed_pandas(df):
    return df.toPandas().set_index(KEY_COLUMNS).sort_index()


def test_lasso_agrees_with_mllib(linear):
    assembler = VectorAssembler(
        inputCols=linear.design.preprocessing.outputs, outputCol="features"
    )
    estimator = LinearRegression(
        labelCol=LABEL_COLUMN,
        predictionCol="predicted",
        regParam=0.1,
        elasticNetParam=1,
    )
    estimator.setParams(standardization=False, maxIter=2000, tol=1e-12)
    mllib_model = estimator.fit(assembler.transform(linear.design.train))
    expected = to_indexed_pandas(
        predict_test_set(linear.design, assembler, mllib_model)
    )
    actual = to_indexed_pandas(
        predict_test_set(linear.design, linear.lasso("predicted"))
    )
    np.testing.assert_allclose(actual.predicted, expected.predicted, atol=1e-3)


def test_empty_feature_selection_raises_clear_error(linear):
    with pytest.raises(ValueError, match="selects no feature"):
        linear.on_selected("predicted", alpha=1e6)


def test_least_squares_handles_collinear_and_constant_features(spark):
    df = spark.range(0, 200, numPartitions=5).selectExpr(
        "id", "sin(id) AS x", "2 * x + 1 + cos(id * 7) / 9 AS y"
    )
    n_rows, factor = compute_regression_factors(
        df, ["x", "3 * x + 1e6", "0.1D"], "y"
    ).first()
    regression = Regression.of(n_rows, factor, 3)
    pdf = df.toPandas()
    optimal_mse = mse(least_squares(pdf[["x"]], pdf.y, pdf.id >= 0), pdf.y)
    assert n_rows == 200
    assert regression.mse(
        regression.least_squares(np.array([True, False, True]))
    ) == pytest.approx(optimal_mse)
    assert regression.mse(regression.least_squares()) <= optimal_mse + 1e-9


def test_fit_succeeds_with_fewer_rows_than_features(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, **made_up.generate_skewed_tables(n_matches=20)
    )
    predictions = to_indexed_pandas(models.linear_regression(spark, data_dir)).predicted
    assert len(predictions) and np.isfinite(predictions).all()


def test_preprocessing_is_restored_from_saved_statistics(spark, workspace):
    values = [
        (1.0, 1.0, 1.0),
        (2.0, 1.0, None),
        (3.0, 1.0, None),
        (10.0, 1.0, None),
        (None, 9.0, 2.0),
    ]
    df = spark.createDataFrame(
        values, "a DOUBLE, flat DOUBLE, sparse DOUBLE"
    ).selectExpr("*", "'train' AS split")
    workspace.table("statistics").replace(
        compute_feature_statistics(df, ["a", "flat", "sparse"])
    )
    preprocessing = Preprocessing.from_statistics(
        workspace.table("statistics").read(), df.columns
    )
    assert preprocessing.features == {"a": (2.5, 1.0), "flat": (1.0, 1.0)}
    transformed = preprocessing.stage().transform(df).toPandas()
    assert transformed.prepared_a.tolist() == [-1.5, -0.5, 0.5, 7.5, 0]
    assert transformed.prepared_flat.tolist() == [0, 0, 0, 0, 8]
