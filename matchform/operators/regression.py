"""Fit many linear models from a single pass over the data.

Each group's rows ``[1, features, label]`` are reduced to the triangular factor of their QR decomposition,
a square matrix on which every linear model has the same squared error as on the original rows. Any
feature subset, union of groups or Lasso penalty can then be fitted without rescanning the data. MLlib
would need one pass per fit, cannot fit per group, and is inexact on collinear features.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from matchform.operators.arrow_tasks import register_pickle_by_value
from matchform.operators.summaries import MatrixAggregator, summarize

register_pickle_by_value(__name__)

# Rows per incremental QR update, small enough to keep the decomposition in the CPU cache.
QR_ROWS = 1_000

# Singular values below this fraction of the largest are treated as exact collinearity.
RANK_TOLERANCE = 1e-12

LASSO_TOLERANCE = 1e-7
LASSO_MAX_SWEEPS = 100_000


class LinearFit(NamedTuple):
    """A linear model with one weight per feature."""

    intercept: float
    weights: np.ndarray


def compute_regression_factors(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    by: Sequence[str] = (),
    with_gaps: bool = False,
) -> DataFrame:
    """Return one row per group with ``n_rows`` and the flattened QR factor (``summary``) for ``Regression.of``.

    Features may be null only if ``with_gaps`` is set. The factor then has twice as many features: the
    zero-filled values, followed by their null indicators. Use ``Regression.filled`` to impute them.
    """
    factor_fn, n_features = (
        (_qr_factor_with_null_flags, 2 * len(feature_cols))
        if with_gaps
        else (_qr_factor, len(feature_cols))
    )
    aggregator = MatrixAggregator(
        n_features + 2,
        factor_fn,
        lambda left, right: _qr_factor(np.vstack([left, right])),
    )
    return summarize(df, by, ["1", *feature_cols, label_col], aggregator)


def _qr_factor_with_null_flags(block: np.ndarray) -> np.ndarray:
    """Compute the QR factor with null indicators. All-zero indicators are skipped, so complete rows cost no extra."""
    null_mask, factors = np.isnan(block[:, 1:-1]), []
    has_null = null_mask.any(axis=1)
    for row_mask in (~has_null, has_null):
        rows = block[row_mask]
        null_flags = null_mask[row_mask]
        if not np.isfinite(rows).all():
            rows[:, :-1] = np.nan_to_num(rows[:, :-1])
        null_col_indices = np.flatnonzero(null_flags.any(axis=0))
        compact_factor = _qr_factor(
            np.hstack([rows[:, :-1], null_flags[:, null_col_indices], rows[:, -1:]])
        )
        factors.append(
            np.zeros((len(compact_factor), block.shape[1] + null_mask.shape[1]))
        )
        factors[-1][
            :, np.r_[: block.shape[1] - 1, block.shape[1] - 1 + null_col_indices, -1]
        ] = compact_factor
    return _qr_factor(np.vstack(factors))


def _qr_factor(block: np.ndarray) -> np.ndarray:
    factor = block[:0]
    for start in range(0, len(block), QR_ROWS):
        factor = np.linalg.qr(
            np.vstack([factor, block[start : start + QR_ROWS]]), mode="r"
        )
    return factor


class Regression(NamedTuple):
    """Sufficient statistics for fitting linear models on one group: its row count and QR factor."""

    n_rows: int
    factor: np.ndarray

    @classmethod
    def of(cls, n_rows: int, summary: Sequence[float], n_features: int) -> "Regression":
        """Create an instance from one output row of ``compute_regression_factors``."""
        return cls(n_rows, np.reshape(summary, (-1, n_features + 2)))

    @classmethod
    def pooled(cls, regressions: Sequence["Regression"]) -> "Regression":
        """Merge the statistics of several groups."""
        return cls(
            sum(reg.n_rows for reg in regressions),
            _qr_factor(np.vstack([reg.factor for reg in regressions])),
        )

    def filled(self, fill_values: np.ndarray) -> "Regression":
        """Impute each feature's nulls with its fill value. The factor must have been computed using ``with_gaps``."""
        intercept, values, null_flags, label = np.hsplit(
            self.factor, np.cumsum([1, len(fill_values), len(fill_values)])
        )
        return self._replace(
            factor=_qr_factor(
                np.hstack([intercept, values + null_flags * fill_values, label])
            )
        )

    @property
    def mean_label(self) -> float:
        """The mean of the label."""
        return float(self.factor[0, -1] / self.factor[0, 0])

    def mse(self, fit: LinearFit) -> float:
        """Return the mean squared error of a model on this group's rows."""
        residual = self.factor @ np.concatenate([[fit.intercept], fit.weights, [-1.0]])
        return float(residual @ residual / self.n_rows)

    def least_squares(self, feature_mask: np.ndarray | bool = True) -> LinearFit:
        """Fit least squares on the features selected by ``feature_mask``. Collinear features share their weight."""
        features, label, norms = self._centred()
        feature_mask = feature_mask & (norms > 0)
        weights = np.zeros(len(norms))
        weights[feature_mask] = (
            np.linalg.lstsq(
                features[:, feature_mask] / norms[feature_mask],
                label,
                rcond=RANK_TOLERANCE,
            )[0]
            / norms[feature_mask]
        )
        return self._with_intercept(weights)

    def lasso(self, alpha: float) -> LinearFit:
        """Fit a Lasso model, minimising half the mean squared error plus ``alpha`` times the L1 norm of the weights."""
        features, label, norms = self._centred()
        covariance = features.T @ features / self.n_rows
        neg_gradient = features.T @ label / self.n_rows
        weights = np.zeros(len(norms))
        tolerance = LASSO_TOLERANCE * np.maximum(1, np.sqrt(covariance.diagonal()))
        # Coordinate descent, updating only the weights that still violate the KKT optimality conditions.
        for _ in range(LASSO_MAX_SWEEPS):
            kkt_violation = np.where(
                weights == 0,
                np.abs(neg_gradient) - alpha,
                np.abs(neg_gradient - alpha * np.sign(weights)),
            )
            unconverged = np.flatnonzero((norms > 0) & (kkt_violation > tolerance))
            if not len(unconverged):
                return self._with_intercept(weights)
            for index in unconverged:
                residual_cov = (
                    neg_gradient[index] + covariance[index, index] * weights[index]
                )
                new_weight = (
                    np.sign(residual_cov)
                    * max(abs(residual_cov) - alpha, 0.0)
                    / covariance[index, index]
                )
                neg_gradient -= covariance[index] * (new_weight - weights[index])
                weights[index] = new_weight
        raise ArithmeticError(f"The Lasso did not converge at alpha {alpha}")

    def _centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mean-centred features and label, and each feature's norm (0 for a constant feature)."""
        features = self.factor[1:, 1:-1]
        label = self.factor[1:, -1]
        norms = np.linalg.norm(features, axis=0)
        return (
            features,
            label,
            np.where(norms > RANK_TOLERANCE * np.abs(self.factor[0, 1:-1]), norms, 0.0),
        )

    def _with_intercept(self, weights: np.ndarray) -> LinearFit:
        means = self.factor[0, 1:-1] / self.factor[0, 0]
        return LinearFit(self.mean_label - float(means @ weights), weights)
