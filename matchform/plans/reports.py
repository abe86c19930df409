"""Data quality and profiling queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchform.features.extras import compute_venue_form
from matchform.jobs.checks import check_drift, check_quality, diagnose, diagnose_csv
from matchform.plans.features import modeling_table
from matchform.plans.inputs import (
    build_modeling_from_csv_lines,
    load_stored_sides,
    create_workspace_with_features,
)
from matchform.reports import (
    completeness,
    diagnostics,
    outliers,
    quality,
    ratings,
    standings,
    teams,
)
from matchform.schema import (
    LEAGUE_KEY,
    SIDE_COLUMNS,
    TEAM_KEY,
    WINDOW_SIZES,
    xg_columns,
)
from matchform.sources.landed import MATCH_FEED, STORED_MATCHES
from matchform.sources.scratch import materialize
from matchform.workspace import Workspace

# The spot check covers the opening months of the first season.
SPOT_CHECK_DATE = date(2014, 12, 1)

# Drift is measured from the start of the current season.
DRIFT_CUT_OFF = date(2024, 8, 1)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the modeling table and return one row per statistic."""
    return check_quality(create_workspace_with_features(spark, data_dir))


def quality_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five affected team rows for each finding in the quality report."""
    rolling_xg_cols = (f"rolling_xg_{size}" for size in WINDOW_SIZES)
    return quality.sample_findings(
        outliers.with_fences(
            _materialize_key_metrics(spark, data_dir, *SIDE_COLUMNS, *rolling_xg_cols)
        )
    )


def diagnostics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run diagnostics on the modeling table and return one row per statistic."""
    return diagnose(create_workspace_with_features(spark, data_dir))


def diagnose_modeling_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of a modeling CSV without match ids: role, missing values, target correlation and summary statistics."""
    workspace = Workspace.temporary(spark)
    export = workspace.export("modeling")
    export.replace(
        build_modeling_from_csv_lines(workspace, data_dir).drop(
            "game_id", "league", "opponent"
        )
    )
    return diagnose_csv(workspace, export.path)


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff_date: date = DRIFT_CUT_OFF
) -> DataFrame:
    """Measure drift in each feature and target since the cutoff date, per league and overall."""
    return check_drift(create_workspace_with_features(spark, data_dir), cutoff_date)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modeling table's size, time range and team count."""
    modeling_df = modeling_table(spark, data_dir)
    return teams.overview(teams.team_totals(modeling_df), len(modeling_df.columns))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the modeling table columns that have missing values, with the total missing count."""
    return completeness.summarize_missing_values(modeling_table(spark, data_dir))


def feed_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed columns that have missing values, per league."""
    return completeness.summarize_missing_values(
        MATCH_FEED.read(spark, data_dir), LEAGUE_KEY
    ).drop("total_missing")


def feed_overview_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row count, time range and approximate distinct match and team counts per league."""
    return completeness.summarize_feed(MATCH_FEED.read(spark, data_dir))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed without its sparse numeric columns and report the action taken for each column."""
    cleaned_df, report_df = completeness.without_sparse_columns(
        MATCH_FEED.read(spark, data_dir)
    )
    Workspace.temporary(spark).table("cleaned_feed").replace(cleaned_df)
    return report_df


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IQR outliers in the strength ratios and efficiencies across all leagues."""
    return outliers.outlier_summary(
        outliers.with_fences(_materialize_key_metrics(spark, data_dir))
    )


def iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``iqr_outliers`` with IQR bounds from approximate quartiles."""
    return outliers.outlier_summary(
        outliers.with_fences(_materialize_key_metrics(spark, data_dir), exact=False)
    )


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every strength ratio and efficiency value that is an IQR outlier within its league."""
    return outliers.outlier_rows(
        outliers.with_fences(
            _materialize_key_metrics(spark, data_dir, *SIDE_COLUMNS), by=LEAGUE_KEY
        )
    )


def rolling_range_check(
    spark: SparkSession, data_dir: str, threshold: float = outliers.ROLLING_XG_LIMIT
) -> DataFrame:
    """Return every rolling xG value that is implausibly high, as defined by ``threshold``."""
    return outliers.implausible_form(
        compute_venue_form(load_stored_sides(spark, data_dir), metrics=["xg"]),
        threshold,
    )


def games_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each league's teams in name order, with their game counts and an outlier flag."""
    return teams.league_rosters(load_stored_sides(spark, data_dir))


def unusual_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams whose game count is an outlier across all leagues."""
    flagged_df = teams.with_unusual_flag(
        materialize(teams.team_totals(load_stored_sides(spark, data_dir)))
    )
    return flagged_df.filter("is_unusual").select(
        *TEAM_KEY, "games", "mean_games", "std_games"
    )


def team_history_sample(
    spark: SparkSession, data_dir: str, cutoff_date: date = SPOT_CHECK_DATE
) -> DataFrame:
    """Return each team's first ten rows before the cutoff date, with their xG form."""
    return teams.opening_rows(load_stored_sides(spark, data_dir), cutoff_date)


def describe_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every xG column of the modeling table."""
    xg_df = _materialize_xg_measures(spark, data_dir)
    return diagnostics.describe(xg_df, xg_columns(xg_df))


def describe_xg_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``describe_xg`` with approximate quartiles."""
    xg_df = _materialize_xg_measures(spark, data_dir)
    return diagnostics.describe(xg_df, xg_columns(xg_df), exact=False)


def describe_xg_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``describe_xg`` per league."""
    xg_df = _materialize_xg_measures(spark, data_dir, *LEAGUE_KEY)
    return diagnostics.describe(xg_df, xg_columns(xg_df), LEAGUE_KEY)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every numeric column of the modeling table with the xG target."""
    return diagnostics.label_correlations(modeling_table(spark, data_dir))


def top_correlations_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns most strongly correlated with the xG target in each league."""
    return diagnostics.strongest(
        diagnostics.label_correlations(modeling_table(spark, data_dir), LEAGUE_KEY),
        LEAGUE_KEY,
    )


def xg_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the xG columns."""
    return diagnostics.xg_correlations(modeling_table(spark, data_dir))


def current_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within each league by efficiency over their last four matches."""
    return standings.rank_current_form(STORED_MATCHES.read(spark, data_dir))


def expected_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season standings comparing actual points with xG-based expected points."""
    return standings.expected_points(STORED_MATCHES.read(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attack and defence ratings per team and season, adjusted for opponent strength."""
    return ratings.compute_team_ratings(STORED_MATCHES.read(spark, data_dir))


def _materialize_key_metrics(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return materialize(
        modeling_table(spark, data_dir).select(*extra_cols, *outliers.KEY_METRICS)
    )


def _materialize_xg_measures(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    modeling_df = modeling_table(spark, data_dir)
    return materialize(modeling_df.selectExpr(*extra_cols, *xg_columns(modeling_df)))
