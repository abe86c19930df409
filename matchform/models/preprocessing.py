"""Feature preprocessing: drop mostly null features, impute the median, and scale by the interquartile range.

MLlib's ``Imputer`` and ``RobustScaler`` use approximate quantiles without interpolation, and the scaler
zeroes any feature whose IQR is zero. The statistics are therefore fitted here and applied with a built-in
``SQLTransformer``, which any Spark application can load.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from matchform.functions import sql
from matchform.models.split import IS_TEST, IS_TRAIN, with_split
from matchform.operators.quantiles import approximate_quantiles, exact_quantiles
from matchform.reports.completeness import MIN_NON_NULL_FRACTION, count_present_values
from matchform.schema import LABEL, SIDE_KEY, feature_columns, require_target


def compute_feature_statistics(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Compute imputation and scaling statistics per group and feature. ``df`` must have a ``split`` column.

    A feature is ``kept`` if it is non-null in at least half of all rows and in at least one training row.
    ``median`` is computed on the training values; ``q1``, ``q3`` and ``scale`` on those values after imputation.
    """
    # Counting all rows reads no columns, whereas counting the training rows would evaluate the split for every row.
    quantile_fn = (
        partial(exact_quantiles, n_rows=None if group_cols else df.count())
        if exact
        else approximate_quantiles
    )
    train_quantiles = quantile_fn(
        df.filter(IS_TRAIN), features, group_cols, fill_with_median=True
    )
    non_null_counts = count_present_values(
        df.select(*group_cols, *map(sql.quoted, features)), group_cols
    )
    stat_exprs = {
        "median": "median",
        "q1": "q1",
        "q3": "q3",
        "scale": "if(q3 = q1, 1D, q3 - q1)",
    }
    return (
        non_null_counts.filter(non_null_counts.column_name.isin(*features))
        .join(train_quantiles, [*group_cols, "column_name"], "left")
        .selectExpr(
            "*",
            f"n_present >= {MIN_NON_NULL_FRACTION} * n_rows AND coalesce(n_values, 0) > 0 AS kept",
        )
        .selectExpr(
            *group_cols,
            "column_name AS feature",
            "coalesce(try_divide(n_present, n_rows), 0D) AS present_share",
            "kept",
            "coalesce(n_values + n_missing, 0) AS n_train",
            "coalesce(n_missing, 0) AS n_filled",
            *(f"if(kept, {expr}, NULL) AS {name}" for name, expr in stat_exprs.items()),
        )
    )


class FeatureScaling(NamedTuple):
    """Fitted median and scale for one feature."""

    median: float
    scale: float


@dataclass(frozen=True)
class Preprocessing:
    """Imputation and scaling parameters for the retained features, with the training row count."""

    features: dict[str, FeatureScaling]
    n_train: int

    @classmethod
    def from_statistics(
        cls, stats_df: DataFrame, feature_order: Sequence[str]
    ) -> "Preprocessing":
        """Build from ungrouped ``compute_feature_statistics`` output, computed or loaded, in ``feature_order``."""
        stats = {row.feature: row for row in stats_df.collect() if row.kept}
        if not stats:
            raise ValueError(
                "No feature is usable: there are no labelled training rows, or all features are sparse"
            )
        scalings = {
            name: FeatureScaling(stats[name].median, stats[name].scale)
            for name in feature_order
            if name in stats
        }
        return cls(scalings, max(row.n_train for row in stats.values()))

    @property
    def outputs(self) -> list[str]:
        """Names of the preprocessed columns, safe to use in SQL without quoting."""
        suffixes = (
            name if name.isascii() and name.isidentifier() else i
            for i, name in enumerate(self.features)
        )
        return [f"prepared_{suffix}" for suffix in suffixes]

    def stage(self) -> SQLTransformer:
        """Build the pipeline stage that adds the preprocessed columns. Nulls become 0, the scaled median."""
        scaled_exprs = [
            f"coalesce(({sql.quoted(name)} - {sql.double(median)}) / {sql.double(scale)}, 0D) AS {output_col}"
            for (name, (median, scale)), output_col in zip(
                self.features.items(), self.outputs
            )
        ]
        return SQLTransformer(
            statement=f"SELECT *, {', '.join(scaled_exprs)} FROM __THIS__"
        )


@dataclass(frozen=True)
class Design:
    """Labelled rows of a modeling table, with their train/test split and preprocessed features."""

    rows: DataFrame
    preprocessing: Preprocessing
    candidates: list[str]
    label: str

    @classmethod
    def fit(
        cls,
        modeling_df: DataFrame,
        train_where: str | None = None,
        exact: bool = True,
        label: str = LABEL,
    ) -> "Design":
        """Split a materialized modeling table by hash or predicate, and fit preprocessing on the training rows."""
        require_target(modeling_df, label)
        if train_where:
            df = modeling_df.selectExpr(
                "*",
                f"if({label} IS NULL, NULL, if({train_where}, 'train', 'test')) AS split",
            )
        else:
            df = with_split(modeling_df, label=label)
        candidates = feature_columns(df.drop("fold"))
        preprocessing = Preprocessing.from_statistics(
            compute_feature_statistics(df, candidates, exact=exact), candidates
        )
        labelled_df = preprocessing.stage().transform(df.filter(f"{label} IS NOT NULL"))
        return cls(labelled_df, preprocessing, candidates, label)

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(IS_TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test rows."""
        return self.rows.filter(IS_TEST)

    def matrix(self) -> DataFrame:
        """Return the key, split, label and preprocessed features under their input names. Dropped features are null."""
        output_cols = dict(zip(self.preprocessing.features, self.preprocessing.outputs))
        feature_exprs = (
            f"{output_cols.get(name, 'double(NULL)')} AS {name}"
            for name in self.candidates
        )
        return self.rows.selectExpr(*SIDE_KEY, "split", LABEL, *feature_exprs)
