"""Command-line interface: ``python -m matchform JOB --data LANDED --output WORKSPACE``."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from matchform.features.modeling import PAIRINGS
from matchform.features.refresh import refresh_modeling_table, write_modeling_table
from matchform.functions.dates import SEASON_START_MONTH, get_season_year
from matchform.functions.numeric import nullify_non_finite
from matchform.ingest.feed import drop_null_extra_columns
from matchform.jobs import (
    checks,
    exact_trees,
    loading,
    prediction,
    refresh,
    selection,
    training,
    undeclared,
)
from matchform.models.selection import usual_candidates
from matchform.models.trees import TreeSettings
from matchform.plans.catalog import QUERIES
from matchform.schema import LABEL, WINDOW_SIZES
from matchform.session import create_session
from matchform.sources.landed import FIXTURES, MATCH_FEED, STORED_MATCHES, LandedTable
from matchform.sources.match_csv import deduplicate_exports, read_lines
from matchform.streaming.feed_quality import FeedQuality
from matchform.streaming.ingest import ContinuousIngest
from matchform.streaming.live_odds import LiveOdds
from matchform.streaming.match_versions import MatchVersions
from matchform.streaming.predictions import RequestScorer
from matchform.streaming.team_form import TeamForm
from matchform.streaming.weekly_totals import WeeklyTotals
from matchform.workspace import Workspace

# Maps each stream name to its job class and landed source tables.
STREAMS = {
    "ingest": (ContinuousIngest, [MATCH_FEED]),
    "versions": (MatchVersions, [MATCH_FEED]),
    "team-form": (TeamForm, [MATCH_FEED]),
    "weekly-totals": (WeeklyTotals, [MATCH_FEED]),
    "feed-quality": (FeedQuality, [MATCH_FEED]),
    "predictions": (RequestScorer, [FIXTURES]),
    "live-odds": (LiveOdds, [MATCH_FEED, FIXTURES]),
}
UPDATING_STREAMS = ("versions", "team-form", "weekly-totals", "live-odds")


def _import(workspace: Workspace, options: Namespace) -> None:
    """initialize the match table from the landed stored_matches"""
    workspace.store.import_matches(
        _read_landed_table(STORED_MATCHES, workspace, options)
    )


def _import_csv(workspace: Workspace, options: Namespace) -> None:
    """initialize the match table from the CSV exports in --data"""
    valid_df, _ = loading.load_csv_lines(
        workspace, read_lines(workspace.spark, _get_data_dir(options))
    )
    workspace.store.import_matches(deduplicate_exports(valid_df))


def _append_csv(workspace: Workspace, options: Namespace) -> None:
    """append new matches from the CSV exports in --data to the match table"""
    n_added = loading.append_csv_lines(
        workspace, read_lines(workspace.spark, _get_data_dir(options)), options.widen
    )
    print(f"Matches added: {n_added}")


def _infer_csv(workspace: Workspace, options: Namespace) -> None:
    """load any CSV files in --data as one table with an inferred schema"""
    loading.load_csv_with_inferred_schema(
        workspace, read_lines(workspace.spark, _get_data_dir(options))
    )


def _ingest(workspace: Workspace, options: Namespace) -> None:
    """backfill the match table from the feed, or append the current season's new matches"""
    feed_df = _read_full_feed(workspace, options)
    workspace.store.ingest(
        drop_null_extra_columns(feed_df) if options.widen else feed_df,
        options.run_at,
        options.widen,
    )


def _repair(workspace: Workspace, options: Namespace) -> None:
    """upsert the provider's corrections and missed matches into the match table"""
    workspace.store.upsert(_read_full_feed(workspace, options), options.run_at)


def _versions(workspace: Workspace, options: Namespace) -> None:
    """write the version history of every match in the feed"""
    loading.write_version_history(
        workspace, _read_landed_table(MATCH_FEED, workspace, options)
    )


def _clean(workspace: Workspace, options: Namespace) -> None:
    """write a deduplicated copy of the match table with normalized team names"""
    loading.write_clean_matches(workspace, workspace.store.matches())


def _features(workspace: Workspace, options: Namespace) -> None:
    """build the modeling table and check its quality"""
    write_modeling_table(
        workspace.modeling, workspace.store.matches(), options.windows, options.pairing
    )
    checks.check_quality(workspace)


def _update_features(workspace: Workspace, options: Namespace) -> None:
    """update the modeling table with new and corrected matches"""
    refresh_modeling_table(workspace.modeling, workspace.store.matches())


def _diagnose(workspace: Workspace, options: Namespace) -> None:
    """write the correlations and summaries of the modeling table, or of --modeling-csv"""
    if options.modeling_csv:
        checks.diagnose_csv(workspace, options.modeling_csv)
    else:
        checks.diagnose(workspace)


def _drift(workspace: Workspace, options: Namespace) -> None:
    """report feature drift since --since"""
    checks.check_drift(
        workspace,
        options.since or date(get_season_year(options.run_at), SEASON_START_MONTH, 1),
    )


def _train(workspace: Workspace, options: Namespace) -> None:
    """fit and compare the six models; without --modeling-csv, also fit the model that scores fixtures"""
    run_id = refresh.run_id_of(options.run_at)
    if options.modeling_csv:
        metrics_df = training.train_from_csv(
            workspace,
            options.modeling_csv,
            run_id,
            options.label,
            _get_tree_settings(options),
        )
    else:
        metrics_df = training.train(
            workspace, run_id, _get_tree_settings(options), options.label
        )
    metrics_df.show(truncate=False)


def _train_leagues(workspace: Workspace, options: Namespace) -> None:
    """fit one linear model per league"""
    workspace.report("league_models").replace(training.train_by_league(workspace))


def _select_model(workspace: Workspace, options: Namespace) -> None:
    """cross-validate the four base models and save the best"""
    selection.select_and_save(
        workspace,
        usual_candidates(_get_tree_settings(options), options.label),
        options.label,
    ).show()


def _model_csv(workspace: Workspace, options: Namespace) -> None:
    """classify the columns of --modeling-csv by their values and fit least squares on the usable ones"""
    if not options.modeling_csv:
        raise ValueError("this job needs --modeling-csv")
    undeclared.model_undeclared_csv(workspace, options.modeling_csv, options.label)


def _exact_boosting(workspace: Workspace, options: Namespace) -> None:
    """fit boosting with exact splits, as a table of nodes and as the forecaster that explain uses"""
    exact_trees.train_exact_boosting(workspace, _get_tree_settings(options))
    exact_trees.train_exact_forecaster(workspace, _get_tree_settings(options))


def _deep_forest(workspace: Workspace, options: Namespace) -> None:
    """grow the forest to full depth, save it and write its out-of-bag predictions"""
    exact_trees.train_deep_forest(workspace, _get_tree_settings(options))


def _rank_features(workspace: Workspace, options: Namespace) -> None:
    """rank the features by permutation importance for the forest that deep-forest saved"""
    exact_trees.rank_forest_features(workspace).orderBy("importance_rank").show(
        truncate=False
    )


def _explain(workspace: Workspace, options: Namespace) -> None:
    """write the five largest feature contributions to each landed fixture's predicted xG"""
    exact_trees.explain(workspace, _read_landed_table(FIXTURES, workspace, options))


def _predict(workspace: Workspace, options: Namespace) -> None:
    """score the landed fixtures from the modeling table, or from --modeling-csv"""
    fixtures_df = _read_landed_table(FIXTURES, workspace, options)
    if options.modeling_csv:
        model_paths = (
            [options.model]
            if options.model
            else workspace.model_locations(training.FORECAST_MODEL)
        )
        workspace.report("rescored").replace(
            prediction.rescore(
                workspace, fixtures_df, options.modeling_csv, *model_paths
            )
        )
    else:
        prediction.predict(workspace, fixtures_df)


def _refresh(workspace: Workspace, options: Namespace) -> None:
    """run every stage from ingest to prediction, or resume the run at --run-at"""
    refresh.refresh(
        workspace, _get_data_dir(options), options.run_at, _get_tree_settings(options)
    )


def _export(workspace: Workspace, options: Namespace) -> None:
    """write the table NAME as CSV and print the folder"""
    export = workspace.export(_name(options))
    export.replace(
        workspace.store.matches()
        if options.name == "matches"
        else workspace.table(options.name).read()
    )
    print(export.path)


def _stream(workspace: Workspace, options: Namespace) -> None:
    """run the streaming job NAME"""
    if _name(options) not in STREAMS:
        raise ValueError(f"NAME must be one of {', '.join(STREAMS)}")
    job_cls, tables = STREAMS[options.name]
    input_streams = [
        table.stream(workspace.spark, _get_data_dir(options), options.files_per_batch)
        for table in tables
    ]
    job_kwargs = {"widen": options.widen} if job_cls is ContinuousIngest else {}
    job_cls(workspace, **job_kwargs).start(
        *input_streams, every=options.every
    ).awaitTermination()


def _compact(workspace: Workspace, options: Namespace) -> None:
    """drop the outdated rows from the output of the stopped stream NAME"""
    if _name(options) not in UPDATING_STREAMS:
        raise ValueError(f"NAME must be one of {', '.join(UPDATING_STREAMS)}")
    job_cls, _ = STREAMS[options.name]
    job_cls(workspace).output.compact()


def _query(workspace: Workspace, options: Namespace) -> None:
    """write the result of the predefined query NAME and show its first rows"""
    if _name(options) not in QUERIES:
        raise ValueError(f"NAME must be one of {', '.join(QUERIES)}")
    result_df = QUERIES[options.name](workspace.spark, _get_data_dir(options))
    workspace.table(f"queries/{options.name}").replace(result_df).show(truncate=False)


JOBS: dict[str, Callable[[Workspace, Namespace], None]] = {
    "import": _import,
    "import-csv": _import_csv,
    "append-csv": _append_csv,
    "infer-csv": _infer_csv,
    "ingest": _ingest,
    "repair": _repair,
    "versions": _versions,
    "clean": _clean,
    "features": _features,
    "update-features": _update_features,
    "diagnose": _diagnose,
    "drift": _drift,
    "train": _train,
    "train-leagues": _train_leagues,
    "select-model": _select_model,
    "model-csv": _model_csv,
    "exact-boosting": _exact_boosting,
    "deep-forest": _deep_forest,
    "rank-features": _rank_features,
    "explain": _explain,
    "predict": _predict,
    "refresh": _refresh,
    "export": _export,
    "stream": _stream,
    "compact": _compact,
    "query": _query,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        JOBS[options.job](
            Workspace(
                spark or create_session(f"matchform {options.job}"), options.output
            ),
            options,
        )
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{parser.prog} {options.job}: {exc}\n")


def _build_parser() -> ArgumentParser:
    jobs_help = "\n".join(f"  {name:<16} {job.__doc__}" for name, job in JOBS.items())
    epilog = f"jobs:\n{jobs_help}\n\nstreams: {', '.join(STREAMS)}"
    parser = ArgumentParser(
        "matchform", epilog=epilog, formatter_class=RawDescriptionHelpFormatter
    )
    add = parser.add_argument
    add("job", choices=JOBS, metavar="JOB", help="one of the jobs below")
    add(
        "name",
        nargs="?",
        metavar="NAME",
        help="the table to export, or the stream or query to run",
    )
    add("--output", required=True, help="the workspace folder")
    add("--data", help="the folder of landed tables")
    add(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.combine(date.today(), time()),
        help="default: today",
    )
    add(
        "--widen",
        action="store_true",
        help="let ingest, its stream and append-csv add columns to the match table",
    )
    add(
        "--since",
        type=date.fromisoformat,
        help="the cut-off of drift; default: the opening of the season",
    )
    add(
        "--windows",
        type=int,
        nargs="+",
        default=WINDOW_SIZES,
        help="the window sizes of form",
    )
    add(
        "--pairing",
        choices=PAIRINGS,
        default="match",
        help="mirror reproduces the legacy positional pairing",
    )
    add(
        "--modeling-csv",
        help="a CSV file or folder to use in place of the modeling table",
    )
    add("--label", default=LABEL, help="the target that the compared models learn")
    add(
        "--model",
        help="the saved model that scores with --modeling-csv; default: the workspace's",
    )
    add("--trees", type=int, default=TreeSettings.n_trees, help="trees in the forest")
    add("--stages", type=int, default=TreeSettings.n_stages, help="stages of boosting")
    add(
        "--every",
        help="a stream's trigger interval, such as '1 minute'; without it the stream stops when done",
    )
    add(
        "--files-per-batch",
        type=int,
        help="the most landed files that a micro-batch takes",
    )
    return parser


def _get_data_dir(options: Namespace) -> str:
    if not options.data:
        raise ValueError("this job needs --data")
    return options.data


def _name(options: Namespace) -> str:
    if not options.name:
        raise ValueError("this job needs a NAME")
    return options.name


def _read_landed_table(
    table: LandedTable, workspace: Workspace, options: Namespace
) -> DataFrame:
    return table.read(workspace.spark, _get_data_dir(options))


def _read_full_feed(workspace: Workspace, options: Namespace) -> DataFrame:
    return nullify_non_finite(
        MATCH_FEED.read_as_landed(workspace.spark, _get_data_dir(options))
    )


def _get_tree_settings(options: Namespace) -> TreeSettings:
    return TreeSettings(n_trees=options.trees, n_stages=options.stages)
