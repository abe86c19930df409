"""Per-league and per-season linear models, fitted in a fixed number of passes regardless of the number of models.

Imputing a constant is a linear function of the zero-filled value and its missing indicator. The rows are therefore
aggregated once in that form, and each model's own medians are applied to the small aggregate.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.functions import sql
from matchform.functions.dates import format_season_label, season_start_year
from matchform.models.linear import build_regressions_by_key
from matchform.models.preprocessing import compute_feature_statistics
from matchform.models.split import IS_TEST, IS_TRAIN, with_split
from matchform.operators.arrow_tasks import Batches, map_to_records, iter_records
from matchform.operators.lookup import lookup_join
from matchform.operators.quantiles import exact_quantiles
from matchform.operators.regression import Regression, compute_regression_factors
from matchform.reports.completeness import MIN_NON_NULL_FRACTION
from matchform.schema import LABEL, LEAGUE_KEY, feature_columns
from matchform.sources.scratch import create_small_df

# A model predicts intercept + sum(weights * (feature - medians) / scales), where a missing feature contributes 0.
# The arrays follow the modeling table's feature order, and a dropped feature has weight 0.
_MODEL_SCHEMA = """
    n_train BIGINT, train_mse DOUBLE,
    intercept DOUBLE, weights ARRAY<DOUBLE>, medians ARRAY<DOUBLE>, scales ARRAY<DOUBLE>
"""


def fit_league_models(modeling_df: DataFrame) -> DataFrame:
    """Fit one least-squares model, with its own preprocessing, for each league that has training rows."""
    features = feature_columns(modeling_df)
    split_df = with_split(modeling_df)
    position_expr = f"array_position({sql.array(map(sql.text, features))}, feature)"
    entry_expr = f"struct({position_expr}, kept, coalesce(median, 0D) AS median, coalesce(scale, 1D) AS scale)"
    stats_df = (
        compute_feature_statistics(split_df, features, LEAGUE_KEY)
        .groupBy("league")
        .agg(F.expr(f"sort_array(collect_list({entry_expr})) AS entries"))
        .selectExpr("league", "entries.kept", "entries.median", "entries.scale")
    )
    schema = StructType.fromDDL(f"league STRING, n_features INT, {_MODEL_SCHEMA}")

    def fit_models(batches: Batches) -> Iterator[tuple]:
        for league, n_rows, summary, feature_mask, medians, scales in iter_records(
            batches
        ):
            regression = Regression.of(n_rows, summary, 2 * len(feature_mask)).filled(
                medians
            )
            fit = regression.least_squares(feature_mask)
            centred_intercept = fit.intercept + fit.weights @ medians
            yield league, feature_mask.sum(), n_rows, regression.mse(
                fit
            ), centred_intercept, fit.weights * scales, medians, scales

    factors_df = compute_regression_factors(
        split_df.filter(IS_TRAIN), features, LABEL, LEAGUE_KEY, with_gaps=True
    )
    models_df = map_to_records(factors_df.join(stats_df, "league"), fit_models, schema)
    return models_df.withColumn("features", F.expr(sql.array(map(sql.text, features))))


def evaluate_league_models(modeling_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Evaluate each league's saved model on that league's test rows."""
    predictions_df = predict_by_key(
        with_split(modeling_df).filter(IS_TEST),
        feature_columns(modeling_df),
        models_df,
        "league",
    )
    return models_df.join(
        _aggregate_errors(predictions_df, "league"), "league", "left"
    ).selectExpr(
        "league",
        "n_train",
        "coalesce(n_test, 0) AS n_test",
        "n_features",
        "train_mse",
        "mse AS test_mse",
        "mae AS test_mae",
    )


def evaluate_walk_forward(lagged_df: DataFrame) -> DataFrame:
    """Measure out-of-sample forecast error by walk-forward validation on a materialized lagged table.

    Each season is predicted by a least-squares model trained on all earlier seasons. ``baseline_mse`` is the error
    of always predicting the mean label of those earlier seasons.
    """
    spark = lagged_df.sparkSession
    features = feature_columns(lagged_df)
    labelled_df = lagged_df.filter(f"{LABEL} IS NOT NULL").selectExpr(
        "*", f"{season_start_year('date')} AS season"
    )
    regressions = build_regressions_by_key(
        labelled_df, features, "season", with_gaps=True
    )
    folds = {
        season: [prior for prior in regressions if prior < season]
        for season in sorted(regressions)[1:]
    }
    folds_df = create_small_df(
        spark,
        [(train, test) for test in folds for train in folds[test]],
        "season INT, forecast INT",
    )
    medians_df = exact_quantiles(
        labelled_df, features, ["season"], {"median": 0.5}, pools=folds_df
    )
    medians_df = medians_df.filter(
        f"n_values >= {MIN_NON_NULL_FRACTION} * (n_values + n_missing)"
    )
    median_lookup = {
        (row.forecast, row.column_name): row.median for row in medians_df.collect()
    }

    model_rows = []
    for season, train_seasons in folds.items():
        feature_mask = np.array([(season, name) in median_lookup for name in features])
        fill_values = np.array(
            [median_lookup.get((season, name), 0.0) for name in features]
        )
        regression = Regression.pooled(
            [regressions[prior] for prior in train_seasons]
        ).filled(fill_values)
        fit = regression.least_squares(feature_mask)
        model_params = (
            fit.intercept + fit.weights @ fill_values,
            fit.weights,
            fill_values,
            np.ones(len(features)),
        )
        model_rows.append(
            (
                season,
                regression.mean_label,
                regression.n_rows,
                regression.mse(fit),
                *model_params,
            )
        )
    models_df = create_small_df(
        spark, model_rows, f"season INT, baseline DOUBLE, {_MODEL_SCHEMA}"
    )
    return models_df.join(
        _aggregate_errors(
            predict_by_key(labelled_df, features, models_df, "season"), "season"
        ),
        "season",
    ).selectExpr(
        f"{format_season_label('season')} AS season",
        "n_train",
        "n_test",
        "train_mse",
        "mse",
        "mae",
        "label_variance + pow(label_mean - baseline, 2) AS baseline_mse",
    )


def predict_by_key(
    df: DataFrame, features: Sequence[str], models_df: DataFrame, join_key: str
) -> DataFrame:
    """Add ``predicted`` using the model that matches each row's ``join_key``. Rows without a model are dropped."""
    terms = (
        f"coalesce(slopes[{i}] * ({name} - medians[{i}]), 0D)"
        for i, name in enumerate(features)
    )
    coefficients_df = models_df.selectExpr(
        join_key,
        "intercept",
        "medians",
        "zip_with(weights, scales, (w, s) -> w / s) AS slopes",
    )
    joined_df = lookup_join(df, coefficients_df, [join_key], "inner")
    return joined_df.selectExpr(
        *df.columns, f"intercept + {' + '.join(terms)} AS predicted"
    )


def _aggregate_errors(predictions_df: DataFrame, group_key: str) -> DataFrame:
    return predictions_df.groupBy(group_key).agg(
        F.count("*").alias("n_test"),
        F.expr(f"avg(pow({LABEL} - predicted, 2)) AS mse"),
        F.expr(f"avg(abs({LABEL} - predicted)) AS mae"),
        F.avg(LABEL).alias("label_mean"),
        F.var_pop(LABEL).alias("label_variance"),
    )
