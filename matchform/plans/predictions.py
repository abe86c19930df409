"""Queries that look up match history for fixtures and compute odds from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform.concurrency import run_concurrently
from matchform.features.modeling import (
    unpivot_by_window_size,
    build_current_and_lagged_tables,
    modeling_table,
)
from matchform.features.timeline import with_gameweek
from matchform.functions.dates import get_season_year
from matchform.jobs.exact_trees import explain, train_exact_forecaster
from matchform.jobs.prediction import (
    fixture_status,
    load_forecaster,
    rescore,
    write_answers,
    write_inputs,
)
from matchform.jobs.refresh import refresh
from matchform.jobs.training import FORECAST_MODEL, train_forecaster
from matchform.models.trees import TreeSettings
from matchform.plans.inputs import (
    RUN_DATE,
    create_workspace_with_features,
    materialize_modeling_table,
)
from matchform.predictions import backtest, history, odds
from matchform.predictions.season import forecast_season
from matchform.session import configure_for_wide_tables
from matchform.sources.landed import FIXTURES, MATCH_FEED, STORED_MATCHES
from matchform.sources.scratch import (
    freeing_disk,
    freeing_shuffles,
    materialize,
    scratch_scope,
)
from matchform.workspace import Workspace

# The model backtest trains on matches before this date and scores the rest.
BACKTEST_FROM = date(2023, 8, 1)


def asof_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixture with the gameweek of the most recent prior match in its league."""
    fixtures_df, matches_df = _load_fixtures_and_matches(spark, data_dir)
    return history.get_previous_gameweek(fixtures_df, with_gameweek(matches_df))


def asof_team_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixture with the home team's last home match and the away team's last away match."""
    return history.summarize_venue_history(*_load_fixtures_and_matches(spark, data_dir))


def recent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home team's last eight home matches and the away team's last eight away matches for each fixture."""
    return history.get_recent_matches(*_load_fixtures_and_matches(spark, data_dir))


def unscorable_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures that cannot be scored, indicating which team has no match history."""
    return history.find_fixtures_without_history(
        *_load_fixtures_and_matches(spark, data_dir)
    )


def fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs for each scorable fixture, unpivoted by ``window_size``."""
    inputs_df = history.build_model_inputs(
        FIXTURES.read(spark, data_dir), materialize_modeling_table(spark, data_dir)
    )
    feature_cols = inputs_df.columns[inputs_df.columns.index("gameweek") :]
    return unpivot_by_window_size(
        inputs_df.filter("reason IS NULL").selectExpr("fixture_id", *feature_cols),
        ["fixture_id"],
    )


def goal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's probability of scoring 0 to 9 goals per fixture, based on the home team's xG form."""
    return odds.goal_probabilities(_compute_form_rates(spark, data_dir))


def scoreline_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of every scoreline up to 9-9 per fixture, based on the home team's xG form."""
    return odds.score_probabilities(_compute_form_rates(spark, data_dir))


def outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win, draw and loss probabilities for every fixture from xG form alone."""
    return odds.with_outcome_probabilities(_compute_form_rates(spark, data_dir))


def backtest_form_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the form-based odds on the stored matches and return metrics per league and season."""
    return backtest.scores_by_season(
        backtest.replay_with_form(STORED_MATCHES.read(spark, data_dir))
    )


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare form-based probabilities with observed outcome frequencies per probability bin."""
    return backtest.calibration(
        backtest.replay_with_form(STORED_MATCHES.read(spark, data_dir))
    )


def backtest_model_odds(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = TreeSettings(),
    since: date = BACKTEST_FROM,
) -> DataFrame:
    """Train on the stored matches before ``since`` and return predicted odds and actual results for the rest."""
    lagged_df = materialize_modeling_table(spark, data_dir, lagged=True)
    return backtest.replay_with_model(
        STORED_MATCHES.read(spark, data_dir), lagged_df, since, settings
    )


def predict_fixtures(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train and save a model, then run the prediction job to get expected goals and odds for every scorable fixture."""
    return _train_and_predict(Workspace.temporary(spark), data_dir, settings)


def explain_predictions(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train and save a model, then return the top five feature contributions to each scorable fixture's predicted xG."""
    workspace = create_workspace_with_features(spark, data_dir)
    train_exact_forecaster(workspace, settings)
    return explain(workspace, FIXTURES.read(spark, data_dir))


def rescore_from_modeling_csv(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = TreeSettings(),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rescore every fixture with the same saved model, using a modeling CSV that includes the provider's corrections."""
    workspace = Workspace.temporary(spark)
    export = workspace.export("modeling")
    # Run training and the CSV export sequentially, since each needs several times the table's size on disk.
    _train_and_predict(workspace, data_dir, settings)
    with freeing_disk(spark):
        workspace.store.import_matches(STORED_MATCHES.read(spark, data_dir))
        workspace.store.upsert(MATCH_FEED.read(spark, data_dir), run_date)
        export.replace(modeling_table(workspace.store.matches()))
    model_paths = workspace.model_locations(FORECAST_MODEL)
    with freeing_disk(spark):
        return rescore(
            workspace, FIXTURES.read(spark, data_dir), export.path, *model_paths
        )


def simulate_season(
    spark: SparkSession,
    data_dir: str,
    season: int = get_season_year(RUN_DATE),
    n_runs: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """Simulate the remaining fixtures to estimate each team's final points and probabilities of finishing first and last."""
    return forecast_season(
        *_load_fixtures_and_matches(spark, data_dir), season, n_runs, seed
    )


def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    settings: TreeSettings = TreeSettings(),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the full pipeline from ingestion to prediction and return every fixture's status and odds."""
    workspace = Workspace.temporary(spark)
    refresh(workspace, data_dir, run_date, settings)
    return fixture_status(workspace)


def _train_and_predict(
    workspace: Workspace, data_dir: str, settings: TreeSettings
) -> DataFrame:
    """Train and score, building fixture inputs during training because boosting's many short jobs leave cores idle."""
    fixtures_df, matches_df = _load_fixtures_and_matches(workspace.spark, data_dir)
    configure_for_wide_tables(workspace.spark)
    modeling_df, lagged_df = build_current_and_lagged_tables(matches_df)

    def prepare_inputs() -> DataFrame:
        with scratch_scope():
            return write_inputs(workspace, fixtures_df, materialize(modeling_df))

    with freeing_shuffles(workspace.spark):
        _, inputs_df = run_concurrently(
            workspace.spark,
            lambda: train_forecaster(workspace, settings, lagged_df),
            prepare_inputs,
        )
    return write_answers(workspace, inputs_df, load_forecaster(workspace))


def _load_fixtures_and_matches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return FIXTURES.read(spark, data_dir), STORED_MATCHES.read(spark, data_dir)


def _compute_form_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    fixtures_df, matches_df = _load_fixtures_and_matches(spark, data_dir)
    lookup_keys_df = fixtures_df.select("league", "home_team", *history.FIXTURE_ORDER)
    return history.with_form_rates(lookup_keys_df, matches_df).select(
        "fixture_id", "home_rate", "away_rate"
    )
