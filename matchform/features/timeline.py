"""Gameweeks and trailing windows over each team's matches, computed in a single shuffle of the rows.

A typical league is small, so one task processes all its rows, ranking its weeks and then evaluating each
team's windows. A large league is partitioned by team instead and gets its gameweeks from a calendar lookup.
Teams that are hot keys are further split into time slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.functions.dates import week_start
from matchform.operators.hot_keys import HotKeys, KeySample
from matchform.operators.lookup import lookup_join
from matchform.operators.ordered import (
    OrderedGroups,
    TrailingAggregate,
    get_required_context,
)
from matchform.schema import LEAGUE_KEY, PLAYING_ORDER, TEAM_KEY
from matchform.sources.scratch import materialize

# Extra partition keys that restrict a window to the team's matches at the same venue.
VENUE_PARTITION_KEYS = ("is_home",)

_SHARD_COLUMN = "_shard"
_PRECOMPUTED_COLUMN = "_known"


@dataclass(frozen=True)
class Timeline:
    """Team rows with trailing aggregates over each team's latest matches."""

    rows: DataFrame

    @classmethod
    def of(
        cls,
        sides_df: DataFrame,
        columns: Mapping[str, TrailingAggregate],
        add_gameweek: bool = False,
        dependent_aggs: Mapping[str, TrailingAggregate] | None = None,
    ) -> "Timeline":
        """Add trailing aggregates over each team's rows in playing order, and optionally ``gameweek``.

        The aggregates in ``dependent_aggs`` share a shuffle with those in ``columns`` and may reference them.
        """
        sample = KeySample(sides_df, TEAM_KEY, PLAYING_ORDER)
        team_groups = OrderedGroups(
            TEAM_KEY, PLAYING_ORDER, sample.hot_keys(), sample.is_large
        )
        df = (
            _precompute_hot_team_aggregates(sides_df, team_groups, columns)
            if dependent_aggs and team_groups.hot
            else sides_df
        )
        df = team_groups.split(df, *get_required_context(dependent_aggs or columns))
        shard_keys = ()
        if add_gameweek:
            df = _assign_gameweeks_and_shards(
                df,
                _build_gameweek_calendar(sides_df, sample.bulky_keys(LEAGUE_KEY)),
                spread_by=team_groups.partition,
            )
            shard_keys = (_SHARD_COLUMN,)
        df = team_groups.evaluate(df, columns, shard_keys)
        if dependent_aggs and team_groups.hot:
            resolved_cols = {
                name: F.expr(
                    f"if({_PRECOMPUTED_COLUMN} IS NULL, {name}, {_PRECOMPUTED_COLUMN}.{name})"
                )
                for name in columns
            }
            df = df.withColumns(resolved_cols).drop(_PRECOMPUTED_COLUMN)
        return cls(
            team_groups.rejoin(
                team_groups.evaluate(df, dependent_aggs or {}, shard_keys)
            ).drop(*shard_keys)
        )

    def select(self, *expressions: str) -> DataFrame:
        """Select the given SQL expressions and return a DataFrame."""
        return self.rows.selectExpr(*expressions)


def with_gameweek(matches_df: DataFrame) -> DataFrame:
    """Add ``gameweek``: the 1-based rank of a match's Monday-to-Sunday week among its league's match weeks.

    Numbering does not reset between seasons.
    """
    calendar_df = _build_gameweek_calendar(
        matches_df, KeySample(matches_df, LEAGUE_KEY).hot_keys()
    )
    return _assign_gameweeks_and_shards(
        matches_df, calendar_df, spread_by=["game_id"]
    ).drop(_SHARD_COLUMN)


def rank_weeks(weeks_df: DataFrame) -> DataFrame:
    """Add ``gameweek`` to rows unique by ``league`` and ``week_start``. Partition size is bounded by the number of weeks."""
    return weeks_df.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY league ORDER BY week_start)) AS gameweek",
    )


def summarize_match_weeks(matches_df: DataFrame) -> DataFrame:
    """Return the gameweek, match count and first and last kick-off for each league and match week."""
    weeks_df = matches_df.groupBy(
        "league", F.expr(week_start("date")).alias("week_start")
    ).agg(
        F.count("*").alias("n_matches"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return rank_weeks(weeks_df).select(
        "league", "gameweek", "week_start", "n_matches", "first_date", "last_date"
    )


def _precompute_hot_team_aggregates(
    sides_df: DataFrame,
    team_groups: OrderedGroups,
    columns: Mapping[str, TrailingAggregate],
) -> DataFrame:
    """Precompute the aggregates of hot teams and store them in the ``_PRECOMPUTED_COLUMN`` struct.

    A row replicated into a later slice lacks its preceding rows there, so its aggregates cannot be recomputed.
    """
    marked_df = team_groups.hot.mark(sides_df, "_marked")
    hot_df = team_groups.trailing(marked_df.filter("_marked IS NOT NULL"), columns)
    hot_df = materialize(
        hot_df.selectExpr(
            "*", f"{sql.struct(list(columns))} AS {_PRECOMPUTED_COLUMN}"
        ).drop(*columns)
    )
    return (
        marked_df.filter("_marked IS NULL")
        .unionByName(hot_df, allowMissingColumns=True)
        .drop("_marked")
    )


def _build_gameweek_calendar(
    df: DataFrame, hot_leagues: HotKeys | None
) -> DataFrame | None:
    """Build the gameweek lookup table for ``hot_leagues``, or return None if there are none."""
    if hot_leagues is None:
        return None
    hot_df = hot_leagues.mark(df, "_marked").filter("_marked IS NOT NULL")
    return summarize_match_weeks(hot_df).select("league", "week_start", "gameweek")


def _assign_gameweeks_and_shards(
    df: DataFrame, calendar_df: DataFrame | None, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``gameweek`` and ``_SHARD_COLUMN``, which forms the partition key together with ``league``.

    A league in the calendar needs no league-wide window, so its rows are hashed across many shards.
    """
    weekly_df = df.selectExpr("*", f"{week_start('date')} AS week_start")
    gameweek_expr = f"bigint(dense_rank() OVER (PARTITION BY league, {_SHARD_COLUMN} ORDER BY week_start))"
    shard_expr = "0"
    if calendar_df is not None:
        weekly_df = lookup_join(weekly_df, calendar_df, ["league", "week_start"])
        gameweek_expr = f"coalesce(gameweek, {gameweek_expr})"
        shard_expr = f"if(gameweek IS NULL, 0, hash({', '.join(spread_by)}))"
    return weekly_df.selectExpr("*", f"{shard_expr} AS {_SHARD_COLUMN}").selectExpr(
        *df.columns, _SHARD_COLUMN, f"{gameweek_expr} AS gameweek"
    )
