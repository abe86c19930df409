"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from matchform.features.modeling import build_current_and_lagged_tables
from matchform.functions import sql
from matchform.ingest.feed import extra_columns
from matchform.jobs.training import train_forecaster
from matchform.models.trees import TreeSettings
from matchform.plans.inputs import create_workspace_with_matches
from matchform.schema import MATCH_COLUMNS
from matchform.session import configure_for_wide_tables
from matchform.sources.landed import FIXTURES, MATCH_FEED, STORED_MATCHES
from matchform.sources.scratch import freeing_shuffles
from matchform.streaming.feed_quality import FeedQuality
from matchform.streaming.ingest import ContinuousIngest
from matchform.streaming.live_odds import LiveOdds
from matchform.streaming.match_versions import MatchVersions
from matchform.streaming.predictions import RequestScorer
from matchform.streaming.team_form import TeamForm
from matchform.streaming.weekly_totals import WeeklyTotals
from matchform.workspace import Workspace


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivered version of each match that streaming ingestion adds to the store."""
    job = ContinuousIngest(create_workspace_with_matches(spark, data_dir))
    job.start(MATCH_FEED.stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_evolve_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed with schema evolution and return the store, including each new row's ``delivery_id``."""
    workspace = create_workspace_with_matches(spark, data_dir)
    feed = MATCH_FEED.read_as_landed(spark, data_dir)
    ContinuousIngest(workspace, widen=True).start(
        MATCH_FEED.stream(spark, data_dir)
    ).awaitTermination()
    stored = workspace.store.table.read().unionByName(
        feed.limit(0), allowMissingColumns=True
    )
    return stored.select(
        *MATCH_COLUMNS, *map(sql.quoted, extra_columns(feed)), "delivery_id"
    )


def stream_match_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's version history from the feed, with validity intervals bounded by feed polls."""
    job = MatchVersions(Workspace.temporary(spark))
    job.start(MATCH_FEED.stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's current home and away form, computed from the feed."""
    job = TeamForm(Workspace.temporary(spark))
    job.start(MATCH_FEED.stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_gameweek_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly goal and xG totals per league, using the latest version of each match."""
    job = WeeklyTotals(Workspace.temporary(spark))
    job.start(MATCH_FEED.stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of the feed's deliveries, rejected rows and missing metrics."""
    job = FeedQuality(Workspace.temporary(spark))
    job.start(MATCH_FEED.stream(spark, data_dir)).awaitTermination()
    return job.read()


def stream_predict_fixtures(
    spark: SparkSession, data_dir: str, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train and save a model, then score the fixture stream and return the predictions."""
    workspace = Workspace.temporary(spark)
    configure_for_wide_tables(spark)
    modeling, lagged = build_current_and_lagged_tables(
        STORED_MATCHES.read(spark, data_dir)
    )
    # Run these steps sequentially: each temporarily needs several times the table's size on disk.
    with freeing_shuffles(spark):
        train_forecaster(workspace, settings, lagged)
        workspace.modeling.replace(modeling)
        job = RequestScorer(workspace)
    job.start(FIXTURES.stream(spark, data_dir)).awaitTermination()
    return job.predictions.read()


def stream_live_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixture's form-based odds, using only the matches delivered as of its request time."""
    job = LiveOdds(Workspace.temporary(spark))
    job.start(
        MATCH_FEED.stream(spark, data_dir), FIXTURES.stream(spark, data_dir)
    ).awaitTermination()
    return job.read()
