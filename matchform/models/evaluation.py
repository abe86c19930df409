"""Model baselines and diagnostics: a recent-form forecast and the effect of label leakage."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.features.modeling import (
    build_current_and_lagged_tables,
    build_modeling_rows,
    modeling_table,
)
from matchform.features.sides import build_mirrored_and_mispaired_rows
from matchform.features.timeline import VENUE_PARTITION_KEYS, Timeline
from matchform.functions import sql
from matchform.models.linear import LinearModels
from matchform.models.preprocessing import Design
from matchform.models.split import IS_TEST, with_split
from matchform.operators.ordered import TrailingAggregate
from matchform.schema import SIDE_KEY, WINDOW_SIZES
from matchform.sources.scratch import freeing_disk, materialize, create_small_df


def predict_test_set(design: Design, *stages: Transformer) -> DataFrame:
    """Apply the stages to the test set and return each row's key with its ``actual`` and ``predicted`` values."""
    actual_expr = f"{design.label} AS actual"
    return (
        PipelineModel(list(stages))
        .transform(design.test)
        .selectExpr(*SIDE_KEY, actual_expr, "predicted")
    )


def evaluate_form_forecast(
    sides_df: DataFrame, window_sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Return the errors, by window size and venue, of forecasting xG as the team's trailing mean at that venue."""
    forecasts = {
        f"forecast_{size}": TrailingAggregate(
            "avg(xg)", size, skip=1, lane=VENUE_PARTITION_KEYS
        )
        for size in window_sizes
    }
    errors = sql.explode_records(
        {"window_size": str(size), "error": f"xg - forecast_{size}"}
        for size in window_sizes
    )
    return (
        Timeline.of(sides_df, forecasts)
        .select("is_home", errors)
        .filter("error IS NOT NULL")
        .groupBy("window_size", "is_home")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("avg(error * error) AS mse"),
            F.expr("avg(abs(error)) AS mae"),
        )
    )


def evaluate_leakage(matches_df: DataFrame) -> DataFrame:
    """Compare least-squares test errors on the modeling table with same-match and with lagged features.

    The difference is the accuracy gained from features that leak the label.
    """
    current_df, lagged_df = build_current_and_lagged_tables(matches_df)
    same_match_metrics_df = _materialize_and_evaluate(
        current_df, "'same_match' AS feature_set"
    )
    lagged_metrics_df = _materialize_and_evaluate(lagged_df, "'lagged' AS feature_set")
    return same_match_metrics_df.unionByName(lagged_metrics_df).drop("train_mse")


def evaluate_pairing(matches_df: DataFrame) -> DataFrame:
    """Compare least-squares errors with the actual opponents and with the legacy positional pairing.

    Both variants use the same rows, labels and split. ``n_mispaired`` counts the test rows paired with a side from
    a different match.
    """
    match_metrics_df = _materialize_and_evaluate(
        modeling_table(matches_df), "'match' AS pairing"
    )
    with freeing_disk(matches_df.sparkSession):
        mirrored_df, mispaired_df = build_mirrored_and_mispaired_rows(matches_df)
        mirror_metrics_df = _materialize_and_evaluate(
            build_modeling_rows(mirrored_df), "'mirror' AS pairing"
        )
        n_mispaired = with_split(mispaired_df, label="xg").filter(IS_TEST).count()
    mispaired_expr = f"if(pairing = 'mirror', {n_mispaired}L, 0) AS n_mispaired"
    metric_columns = ("train_mse", "mse", "mae", "baseline_mse")
    return match_metrics_df.unionByName(mirror_metrics_df).selectExpr(
        "pairing", "n_train", "n_test", mispaired_expr, *metric_columns
    )


def _materialize_and_evaluate(modeling_df: DataFrame, variant_expr: str) -> DataFrame:
    """Return the single row from ``_evaluate_least_squares``, keeping the table on disk only while it is needed."""
    spark = modeling_df.sparkSession
    with freeing_disk(spark):
        metrics_df = _evaluate_least_squares(
            materialize(modeling_df.drop("league", "date", "opponent")), variant_expr
        )
        return create_small_df(spark, metrics_df.collect(), metrics_df.schema.toDDL())


def _evaluate_least_squares(modeling_df: DataFrame, variant_expr: str) -> DataFrame:
    design = Design.fit(modeling_df)
    linear_models = LinearModels.of(design)
    return predict_test_set(
        design, linear_models.least_squares("predicted")
    ).selectExpr(
        variant_expr,
        f"{linear_models.train.n_rows}L AS n_train",
        "count(*) AS n_test",
        f"{sql.double(linear_models.train.mse(linear_models.train.least_squares()))} AS train_mse",
        "avg(pow(actual - predicted, 2)) AS mse",
        "avg(abs(actual - predicted)) AS mae",
        f"avg(pow(actual - {sql.double(linear_models.train.mean_label)}, 2)) AS baseline_mse",
    )
