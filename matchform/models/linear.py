"""Least squares, Lasso, feature selection and cross-validation, computed in a single pass over the labelled rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from matchform.functions import sql
from matchform.models.preprocessing import Design
from matchform.operators.arrow_tasks import iter_records
from matchform.operators.regression import (
    LinearFit,
    Regression,
    compute_regression_factors,
)
from matchform.schema import LABEL
from matchform.sources.scratch import create_small_df

LASSO_ALPHA = 0.1
LASSO_PATH = (1.0, 0.3, 0.1, 0.03, 0.01, 0.003)

# Minimum absolute Lasso coefficient for a feature to be selected.
SELECTION_THRESHOLD = 1e-5


def build_linear_stage(
    input_cols: Sequence[str], fit: LinearFit, output_col: str
) -> SQLTransformer:
    """Build a pipeline stage that applies a fitted linear model."""
    terms = [
        f"{sql.double(weight)} * {name}"
        for name, weight in zip(input_cols, fit.weights)
        if weight
    ]
    prediction = " + ".join([sql.double(fit.intercept), *terms])
    return SQLTransformer(
        statement=f"SELECT *, {prediction} AS {output_col} FROM __THIS__"
    )


def build_regressions_by_key(
    df: DataFrame,
    input_cols: Sequence[str],
    key: str,
    with_gaps: bool = False,
    label: str = LABEL,
) -> dict[Any, Regression]:
    """Collect a regression summary for each value of a low-cardinality ``key``, such as fold or season."""
    factors = (
        compute_regression_factors(df, input_cols, label, [key], with_gaps)
        .toArrow()
        .to_batches()
    )
    n_features = len(input_cols) * (2 if with_gaps else 1)
    return {
        value: Regression.of(n_rows, summary, n_features)
        for value, n_rows, summary in iter_records(factors)
    }


class CrossValidation(NamedTuple):
    """Row count and held-out MSE for each fold."""

    n_rows: dict[int, int]
    mse: dict[int, float]

    @property
    def average_mse(self) -> float:
        """Unweighted mean of the per-fold MSE."""
        return float(np.mean(list(self.mse.values())))

    @property
    def mse_two_std(self) -> float:
        """Twice the population standard deviation of the per-fold MSE."""
        return 2 * float(np.std(list(self.mse.values())))


@dataclass(frozen=True)
class LinearModels:
    """Per-fold regression summaries of a design, used to fit every linear model without rescanning the data."""

    design: Design
    folds: dict[int, Regression]
    test: Regression | None

    @classmethod
    def of(cls, design: Design) -> "LinearModels":
        """Summarise the design in one pass. Test rows have a null fold and form a group excluded from fitting."""
        groups = build_regressions_by_key(
            design.rows, design.preprocessing.outputs, "fold", label=design.label
        )
        test = groups.pop(None, None)
        return cls(design, dict(sorted(groups.items())), test)

    @cached_property
    def train(self) -> Regression:
        """Regression summary pooled over all training folds."""
        return Regression.pooled(list(self.folds.values()))

    def least_squares(self, output_col: str) -> SQLTransformer:
        """Fit least squares on all features."""
        return self._stage(self.train.least_squares(), output_col)

    def lasso(self, output_col: str, alpha: float = LASSO_ALPHA) -> SQLTransformer:
        """Fit the Lasso on all features."""
        return self._stage(self.train.lasso(alpha), output_col)

    def on_selected(
        self, output_col: str, alpha: float = LASSO_ALPHA
    ) -> SQLTransformer:
        """Fit least squares on the features selected by the Lasso."""
        return self._stage(self.train.least_squares(self._selection(alpha)), output_col)

    def selected_features(self, alpha: float = LASSO_ALPHA) -> list[str]:
        """Return the features selected by the Lasso. Raises ``ValueError`` if there are none."""
        return [
            name
            for name, selected in zip(
                self.design.preprocessing.features, self._selection(alpha)
            )
            if selected
        ]

    def cross_validation(self, alpha: float = LASSO_ALPHA) -> CrossValidation:
        """Cross-validate ``on_selected``. Preprocessing and feature selection use all training rows, not each fold."""
        if len(self.folds) < 2:
            raise ValueError(
                "Cross-validation needs training rows in at least two folds"
            )
        feature_mask = self._selection(alpha)
        mse_by_fold = {}
        for fold, held_out in self.folds.items():
            train_folds = Regression.pooled(
                [summary for other, summary in self.folds.items() if other != fold]
            )
            mse_by_fold[fold] = held_out.mse(train_folds.least_squares(feature_mask))
        return CrossValidation(
            {fold: summary.n_rows for fold, summary in self.folds.items()}, mse_by_fold
        )

    def cross_validation_table(self, alpha: float = LASSO_ALPHA) -> DataFrame:
        """Return the ``cross_validation`` results as a DataFrame with one row per fold."""
        scores = self.cross_validation(alpha)
        overall = scores.average_mse, scores.mse_two_std
        return self._table(
            [
                (fold, scores.n_rows[fold], mse, *overall)
                for fold, mse in scores.mse.items()
            ],
            "fold INT, n_rows BIGINT, mse DOUBLE, average_mse DOUBLE, mse_two_std DOUBLE",
        )

    def lasso_coefficients(self, alpha: float = LASSO_ALPHA) -> DataFrame:
        """Return each feature's Lasso coefficient and selection flag, plus a row for the intercept."""
        fit = self.train.lasso(alpha)
        features = zip(
            self.design.preprocessing.features,
            fit.weights.tolist(),
            _is_selected(fit).tolist(),
        )
        return self._table(
            [*features, ("(intercept)", fit.intercept, False)],
            "feature STRING, coefficient DOUBLE, selected BOOLEAN",
        )

    def lasso_path(self, alphas: Sequence[float] = LASSO_PATH) -> DataFrame:
        """Compute the Lasso regularisation path, showing the trade-off between error and number of features."""
        steps = []
        for step, alpha in enumerate(alphas, start=1):
            fit = self.train.lasso(alpha)
            train_mse = self.train.mse(fit)
            l1_norm = float(np.abs(fit.weights).sum())
            test_mse = self.test.mse(fit) if self.test else None
            objective = train_mse / 2 + alpha * l1_norm
            steps.append(
                (
                    step,
                    alpha,
                    objective,
                    train_mse,
                    l1_norm,
                    int(_is_selected(fit).sum()),
                    test_mse,
                )
            )
        return self._table(
            steps,
            "step INT, alpha DOUBLE, objective DOUBLE, train_mse DOUBLE, l1_norm DOUBLE, n_selected INT, "
            "test_mse DOUBLE",
        )

    def _selection(self, alpha: float) -> np.ndarray:
        selected = _is_selected(self.train.lasso(alpha))
        if not selected.any():
            raise ValueError(
                f"The Lasso selects no feature at alpha {alpha}; choose a smaller penalty"
            )
        return selected

    def _stage(self, fit: LinearFit, output_col: str) -> SQLTransformer:
        return build_linear_stage(self.design.preprocessing.outputs, fit, output_col)

    def _table(self, records: list[tuple], schema: str) -> DataFrame:
        return create_small_df(self.design.rows.sparkSession, records, schema)


def _is_selected(fit: LinearFit) -> np.ndarray:
    return np.abs(fit.weights) >= SELECTION_THRESHOLD
