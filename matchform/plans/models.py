"""Queries that prepare, fit and evaluate expected-goals models."""

from pyspark.sql import DataFrame, SparkSession

from matchform.concurrency import run_concurrently
from matchform.features.modeling import unpivot_by_window_size
from matchform.jobs.exact_trees import (
    grow_deep_forest,
    rank_forest_features,
    train_deep_forest,
    train_exact_boosting,
)
from matchform.jobs.refresh import run_id_of
from matchform.jobs.selection import select_and_save
from matchform.jobs.training import (
    MATCH_MODEL,
    train_and_compare,
    train_by_league,
    train_from_csv,
)
from matchform.jobs.undeclared import model_undeclared_csv
from matchform.models.evaluation import (
    evaluate_form_forecast,
    predict_test_set,
    evaluate_leakage,
    evaluate_pairing,
)
from matchform.models.grouped import evaluate_walk_forward
from matchform.models.linear import LinearModels
from matchform.models.preprocessing import Design, compute_feature_statistics
from matchform.models.run_report import read_report, flatten_reports
from matchform.models.selection import usual_candidates
from matchform.models.split import with_split
from matchform.models.store import XgModel
from matchform.models.suite import BASE_MODELS, MODEL_NAMES, ModelSuite
from matchform.models.trees import TreeModels, TreeSettings
from matchform.plans.inputs import (
    RUN_DATE,
    build_modeling_from_csv_lines,
    build_modeling_from_feed,
    load_stored_sides,
    create_workspace_with_features,
    materialize_modeling_table,
)
from matchform.schema import LABEL, SIDE_KEY, feature_columns
from matchform.session import configure_for_wide_tables
from matchform.sources.landed import STORED_MATCHES
from matchform.workspace import Workspace

RUN_ID = run_id_of(RUN_DATE)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a train/test split and fold to every labeled team row."""
    labeled_df = load_stored_sides(spark, data_dir).filter("xg IS NOT NULL")
    return with_split(labeled_df.selectExpr(*SIDE_KEY, "team", f"xg AS {LABEL}"))


def preprocess_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the preprocessing statistics for scoring and return each feature's usability, training median and scale."""
    modeling_df = materialize_modeling_table(spark, data_dir)
    stats_df = compute_feature_statistics(
        with_split(modeling_df), feature_columns(modeling_df)
    )
    return (
        Workspace.temporary(spark)
        .table("models/preprocessing")
        .replace(stats_df)
        .drop("n_train")
    )


def preprocess_statistics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the medians and scales of the usable features using approximate quantiles."""
    modeling_df = materialize_modeling_table(spark, data_dir)
    stats_df = compute_feature_statistics(
        with_split(modeling_df), feature_columns(modeling_df), exact=False
    )
    return stats_df.filter("kept").drop("present_share", "kept")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled rows with imputed and scaled features, unpivoted by ``window_size``."""
    return unpivot_by_window_size(_fit_design(spark, data_dir).matrix(), SIDE_KEY)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares on all features and return the test set predictions."""
    design = _fit_design(spark, data_dir)
    return predict_test_set(design, LinearModels.of(design).least_squares("predicted"))


def lasso_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Lasso model and return the test set predictions."""
    design = _fit_design(spark, data_dir)
    return predict_test_set(design, LinearModels.of(design).lasso("predicted"))


def lasso_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Lasso coefficients and whether each feature is selected."""
    return LinearModels.of(_fit_design(spark, data_dir)).lasso_coefficients()


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Lasso error metrics and feature count at six regularization strengths."""
    return LinearModels.of(_fit_design(spark, data_dir)).lasso_path()


def selected_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the Lasso-selected features, fit least squares on them, and return the test set predictions."""
    linear_models = LinearModels.of(_fit_design(spark, data_dir))
    Workspace.temporary(spark).report("selected_features").replace(
        linear_models.lasso_coefficients().filter("selected")
    )
    return predict_test_set(
        linear_models.design, linear_models.on_selected("predicted")
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation errors for the selected-feature regression on the training set."""
    return LinearModels.of(_fit_design(spark, data_dir)).cross_validation_table()


def random_forest(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a random forest and return the test set predictions."""
    tree_models = TreeModels(_fit_design(spark, data_dir), settings)
    return predict_test_set(
        tree_models.design, tree_models.assembler, tree_models.forest("predicted")
    )


def gradient_boosting(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit a gradient boosting model and return the test set predictions."""
    tree_models = TreeModels(_fit_design(spark, data_dir), settings)
    return predict_test_set(
        tree_models.design, tree_models.assembler, tree_models.boosting("predicted")
    )


def boosting_trees(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Fit exact-split boosting initialized at the mean and return every tree node with the per-stage errors."""
    return train_exact_boosting(
        create_workspace_with_features(spark, data_dir), settings
    )


def forest_out_of_bag(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return a fully grown forest's in-bag, out-of-bag and overall predictions for every labeled row."""
    return train_deep_forest(create_workspace_with_features(spark, data_dir), settings)


def deep_forest_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Rank features by out-of-bag permutation importance in a fully grown forest."""
    workspace = create_workspace_with_features(spark, data_dir)
    grow_deep_forest(workspace, settings)
    return rank_forest_features(workspace)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Rank features by importance in the random forest and gradient boosting models."""
    tree_models = TreeModels(_fit_design(spark, data_dir), settings)
    forest, boosting = run_concurrently(
        spark,
        lambda: tree_models.forest("forest"),
        lambda: tree_models.boosting("boosting"),
    )
    return tree_models.importances(
        {MODEL_NAMES["forest"]: forest, MODEL_NAMES["boosting"]: boosting}
    )


def stacked_ensemble(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return predictions from the four base models and their stacked ensemble for every labeled row."""
    suite = ModelSuite.fit(_fit_design(spark, data_dir), settings, select=False)
    return suite.predictions.select(
        *SIDE_KEY, "split", "actual", *BASE_MODELS, "ensemble"
    )


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the actual and predicted test set values for all six models."""
    return ModelSuite.fit(_fit_design(spark, data_dir), settings).residuals()


def train_models(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Run the training job and return the test errors of its six models."""
    return train_and_compare(
        create_workspace_with_features(spark, data_dir), RUN_ID, settings
    )


def train_from_modeling_csv(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = TreeSettings(),
    label: str = "target_np_xg",
) -> DataFrame:
    """Run the training job for the given label using only a modeling CSV built from the landed exports."""
    workspace = Workspace.temporary(spark)
    export = workspace.export("modeling")
    export.replace(build_modeling_from_csv_lines(workspace, data_dir))
    return train_from_csv(workspace, export.path, RUN_ID, label, settings)


def model_undeclared_columns(
    spark: SparkSession, data_dir: str, label: str = LABEL
) -> DataFrame:
    """Fit a model on a modeling CSV with the feed's extra columns and return column kinds, roles and model errors."""
    workspace = Workspace.temporary(spark)
    export = workspace.export("modeling")
    export.replace(build_modeling_from_feed(spark, data_dir))
    return model_undeclared_csv(workspace, export.path, label)


def select_best_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the four base models' cross-validation errors and the best model's test error after saving and reloading it."""
    return select_and_save(
        create_workspace_with_features(spark, data_dir), usual_candidates(settings)
    )


def run_report(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = TreeSettings(),
    run_id: str = RUN_ID,
) -> DataFrame:
    """Run the training job and read back its JSON report, flattened to one row per metric."""
    workspace = create_workspace_with_features(spark, data_dir)
    train_and_compare(workspace, run_id, settings)
    return flatten_reports(read_report(spark, workspace.training_reports, run_id))


def score_saved_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Score the full modeling table with the boosting model before and after a save/load round trip."""
    modeling_df = materialize_modeling_table(spark, data_dir)
    tree_models = TreeModels(Design.fit(modeling_df), settings)
    model = tree_models.with_preprocessing(tree_models.boosting("boosting"))
    pinned_path, trained_path = Workspace.temporary(spark).model_locations(MATCH_MODEL)
    model.save(spark, trained_path)
    scored_df = XgModel.load(spark, pinned_path, trained_path).predict(
        model.predict(modeling_df, "predicted_before_save"), "predicted"
    )
    return scored_df.selectExpr(
        *SIDE_KEY, f"{LABEL} AS actual", "predicted", "predicted_before_save"
    )


def form_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of the baseline that models must beat: forecasting xG from form alone."""
    return evaluate_form_forecast(load_stored_sides(spark, data_dir))


def league_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate linear model for each league and return its error metrics."""
    return train_by_league(create_workspace_with_features(spark, data_dir))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's forecast error when training only on earlier seasons with lagged features."""
    return evaluate_walk_forward(
        materialize_modeling_table(spark, data_dir, lagged=True)
    )


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure target leakage by comparing least squares errors with same-match and lagged features."""
    configure_for_wide_tables(spark)
    return evaluate_leakage(STORED_MATCHES.read(spark, data_dir))


def pairing_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare least squares errors using actual opponents and the legacy positional pairing."""
    configure_for_wide_tables(spark)
    return evaluate_pairing(STORED_MATCHES.read(spark, data_dir))


def _fit_design(spark: SparkSession, data_dir: str) -> Design:
    return Design.fit(materialize_modeling_table(spark, data_dir))
