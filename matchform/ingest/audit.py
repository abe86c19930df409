"""Audits of the insert-only match table: season coverage, and missing or stale data relative to the feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.functions.dates import (
    format_season_label,
    get_season_year,
    season_start_year,
    week_start,
)
from matchform.ingest.feed import (
    DELIVERY_ORDER,
    FIRST_SEASON,
    accepted,
    filter_by_season_range,
    get_latest_versions,
)
from matchform.operators.lookup import lookup_join
from matchform.schema import LEAGUE_KEY, METRIC_COLUMNS


def summarize_season_coverage(matches_df: DataFrame, run_at: date) -> DataFrame:
    """Return the match, team and match week counts and the date range for each league and season."""
    appearances_df = matches_df.selectExpr(
        "league",
        "date",
        f"{season_start_year('date')} AS season_start",
        f"{week_start('date')} AS week",
        "explode(array(home_team, away_team)) AS team",
    )
    # A season spans at most 54 consecutive weeks, so its match weeks fit in a 64-bit bitmask.
    team_seasons_df = appearances_df.groupBy("league", "season_start", "team").agg(
        F.count("*").alias("games"),
        F.expr(
            "bit_or(shiftleft(1L, CAST(pmod(floor(unix_date(week) / 7), 64) AS INT))) AS weeks"
        ),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return (
        team_seasons_df.groupBy(
            "league",
            F.expr(format_season_label("season_start")).alias("season"),
            "season_start",
        )
        .agg(
            F.expr("sum(games) DIV 2 AS n_matches"),
            F.count("team").alias("n_teams"),
            F.expr("CAST(bit_count(bit_or(weeks)) AS BIGINT) AS n_weeks"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("is_current", F.col("season_start") == get_season_year(run_at))
        .drop("season_start")
    )


def find_missing_matches(
    feed_df: DataFrame,
    stored_df: DataFrame,
    run_at: date,
    first_season: int = FIRST_SEASON,
) -> DataFrame:
    """Return matches from completed seasons that are in the feed but not in the match table.

    Incremental updates only cover the current season, so they never add these matches.
    ``league_is_stored`` distinguishes a gap in a stored league from a league that was never loaded.
    """
    detail_cols = ["league", "date", "home_team", "away_team"]
    deliveries_df = filter_by_season_range(
        accepted(feed_df), first_season, get_season_year(run_at) - 1
    )
    missing_df = (
        deliveries_df.select("game_id", *detail_cols, *DELIVERY_ORDER)
        .distinct()
        .groupBy("game_id")
        .agg(
            F.max_by(F.struct(*detail_cols), F.struct(*DELIVERY_ORDER)).alias("latest"),
            F.count("*").alias("n_deliveries"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .join(stored_df.select("game_id"), "game_id", "left_anti")
        .select("game_id", "latest.*", "n_deliveries", "first_fetched_at")
    )
    stored_leagues_df = stored_df.selectExpr("league", "true AS is_stored").distinct()
    return lookup_join(missing_df, stored_leagues_df, LEAGUE_KEY).selectExpr(
        *missing_df.columns, "is_stored IS NOT NULL AS league_is_stored"
    )


def find_stale_values(feed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return one row for each stored metric that differs from the provider's latest version of the match."""
    latest_df = get_latest_versions(
        accepted(feed_df).select("game_id", *DELIVERY_ORDER, *METRIC_COLUMNS)
    )
    latest_df = latest_df.selectExpr(
        "game_id", "fetched_at", *(f"{name} AS feed_{name}" for name in METRIC_COLUMNS)
    )
    unpivot_expr = sql.explode_records(
        {
            "column_name": sql.text(name),
            "stored_value": f"double({name})",
            "feed_value": f"double(feed_{name})",
        }
        for name in METRIC_COLUMNS
    )
    return (
        stored_df.join(latest_df, "game_id")
        .selectExpr("game_id", "league", "fetched_at", unpivot_expr)
        .filter("NOT (stored_value <=> feed_value)")
        .select(
            "game_id",
            "column_name",
            "league",
            "stored_value",
            "feed_value",
            "fetched_at",
        )
    )
