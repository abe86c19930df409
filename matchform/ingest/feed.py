"""Filter and deduplicate the match feed. Every poll resends the season to date, so most matches arrive many times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.functions import sql
from matchform.functions.dates import season_start_literal, season_start_year
from matchform.operators.bloom import bloom_anti_join
from matchform.operators.lookup import lookup_join
from matchform.operators.top import deduplicate_by_key
from matchform.schema import MATCH_COLUMNS, REQUIRED_COLUMNS

# Start year of the earliest season to retain.
FIRST_SEASON = 2014

DELIVERY_ORDER = ("fetched_at", "delivery_id")
DELIVERY_COLUMNS = (*MATCH_COLUMNS, "delivery_id", "fetched_at")

IS_INCOMPLETE_EXPR = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)

# Updates cover only the current season, so this selects the rows that a run at poll time would have loaded.
FETCHED_IN_SEASON_EXPR = (
    f"{season_start_year('date')} = {season_start_year('fetched_at')}"
)


def extra_columns(feed: DataFrame) -> list[str]:
    """Return the provider's columns that are not part of the standard delivery schema."""
    return [name for name in feed.columns if name not in DELIVERY_COLUMNS]


def drop_null_extra_columns(feed: DataFrame) -> DataFrame:
    """Drop extra columns that are entirely null, as they are in polls that predate the column."""
    extra_cols = extra_columns(feed)
    _, *non_null_counts = feed.selectExpr(
        "count(*)", *(f"count({sql.quoted(name)})" for name in extra_cols)
    ).first()
    return feed.drop(
        *(name for name, count in zip(extra_cols, non_null_counts) if not count)
    )


def accepted(feed: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the deliveries that have all required fields: match id, league, date and both teams."""
    return feed.filter(f"NOT ({IS_INCOMPLETE_EXPR})").select(
        *DELIVERY_COLUMNS, *map(sql.quoted, extra_cols)
    )


def rejected(feed: DataFrame) -> DataFrame:
    """Return incomplete deliveries with all their columns, listing the null required fields in ``missing_fields``."""
    missing_exprs = ", ".join(
        f"if({name} IS NULL, {sql.text(name)}, NULL)" for name in REQUIRED_COLUMNS
    )
    return feed.filter(IS_INCOMPLETE_EXPR).selectExpr(
        "*", f"concat_ws(',', {missing_exprs}) AS missing_fields"
    )


def filter_by_season_range(
    df: DataFrame, first_season: int, last_season: int | None = None
) -> DataFrame:
    """Keep rows dated from ``first_season`` through ``last_season`` inclusive, both given as start years."""
    df = df.filter(f"date >= {season_start_literal(first_season)}")
    return (
        df
        if last_season is None
        else df.filter(f"date < {season_start_literal(last_season + 1)}")
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each match."""
    return deduplicate_by_key(deliveries, ["game_id"], DELIVERY_ORDER)


def find_new_matches(
    deliveries: DataFrame, stored: DataFrame, first_season: int
) -> DataFrame:
    """Return the latest version of each delivered match whose id is not already stored under any date.

    Polls mostly repeat matches stored from ``first_season`` onward, so only those are anti-joined directly. The few
    remaining ids are checked against older seasons using a Bloom filter.
    """
    recent_ids = filter_by_season_range(stored, first_season).select("game_id")
    candidate_ids = (
        deliveries.select("game_id").distinct().join(recent_ids, "game_id", "left_anti")
    )
    new_ids = bloom_anti_join(
        candidate_ids,
        stored.filter(f"date < {season_start_literal(first_season)}"),
        "game_id",
    )
    return get_latest_versions(deliveries).join(new_ids, "game_id")


def union_new_deliveries(stored: DataFrame, feed: DataFrame, season: int) -> DataFrame:
    """Union the stored matches with a season's raw deliveries of new matches, keeping duplicates and extra columns."""
    deliveries = filter_by_season_range(feed, season, season)
    existing_ids = (
        deliveries.select("game_id")
        .distinct()
        .join(stored.select("game_id"), "game_id", "left_semi")
    )
    return stored.unionByName(
        lookup_join(deliveries, existing_ids, ["game_id"], "left_anti"),
        allowMissingColumns=True,
    )
