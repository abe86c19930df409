"""Read and write the JSON report of a training run."""

import json
import re

from pyspark.sql import DataFrame, SparkSession

from matchform.functions import sql
from matchform.models.linear import CrossValidation
from matchform.sources import files

REPORT_SCHEMA = """
    run_id STRING,
    models MAP<STRING, STRUCT<mse: DOUBLE, mae: DOUBLE>>,
    selected_features ARRAY<STRING>,
    cross_validation STRUCT<mse_by_fold: MAP<STRING, DOUBLE>, average_mse: DOUBLE, mse_two_std: DOUBLE>
"""


def validate_run_id(run_id: str) -> str:
    """Return the run id, or raise ``ValueError`` if it is not safe to use in a file name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", run_id):
        raise ValueError(
            f"A run id is made of letters, digits, '_' and '-', unlike {run_id!r}"
        )
    return run_id


def write_report(
    folder: str,
    run_id: str,
    metrics_df: DataFrame,
    selected_features: list[str],
    cv_scores: CrossValidation,
) -> None:
    """Write the report to a JSON file named after the run id. ``metrics_df`` has one row per model."""
    report = {
        "run_id": run_id,
        "models": {
            row.model: {"mse": row.mse, "mae": row.mae}
            for row in metrics_df.orderBy("model").collect()
        },
        "selected_features": selected_features,
        "cross_validation": {
            "mse_by_fold": cv_scores.mse,
            "average_mse": cv_scores.average_mse,
            "mse_two_std": cv_scores.mse_two_std,
        },
    }
    files.write_text(
        metrics_df.sparkSession,
        _report_path(folder, run_id),
        json.dumps(report, indent=2, allow_nan=False),
    )


def read_report(spark: SparkSession, folder: str, run_id: str) -> DataFrame:
    """Read a run's report as a single-row DataFrame with ``REPORT_SCHEMA``."""
    return spark.read.json(
        _report_path(folder, run_id),
        schema=REPORT_SCHEMA,
        multiLine=True,
        mode="FAILFAST",
    )


def flatten_reports(reports_df: DataFrame) -> DataFrame:
    """Flatten reports to one row per metric: ``run_id``, ``section``, ``name``, ``statistic`` and ``value``."""

    def metric_expr(section: str, name: str, statistic: str, value: str) -> str:
        return f"struct('{section}' AS section, {name} AS name, '{statistic}' AS statistic, {value} AS value)"

    model_metrics = sql.array(
        metric_expr("model", "m.key", stat, f"m.value.{stat}")
        for stat in ("mse", "mae")
    )
    selected_metric = metric_expr("selected_feature", "feature", "selected", "1D")
    fold_metric = metric_expr(
        "cross_validation", "concat('fold_', f.key)", "mse", "f.value"
    )
    cv_metrics = (
        metric_expr("cross_validation", "'all'", s, f"cross_validation.{s}")
        for s in ("average_mse", "mse_two_std")
    )
    sections = [
        f"flatten(transform(map_entries(models), m -> {model_metrics}))",
        f"transform(selected_features, feature -> {selected_metric})",
        f"transform(map_entries(cross_validation.mse_by_fold), f -> {fold_metric})",
        sql.array(cv_metrics),
    ]
    return reports_df.selectExpr("run_id", f"inline(concat({', '.join(sections)}))")


def _report_path(folder: str, run_id: str) -> str:
    return f"{folder}/run_{validate_run_id(run_id)}.json"
