"""Streaming aggregation of goals and xG per league and week, with corrections replacing earlier values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchform.features.timeline import rank_weeks
from matchform.functions import sql
from matchform.functions.dates import week_start
from matchform.ingest.feed import DELIVERY_ORDER, accepted
from matchform.sources.scratch import materialize
from matchform.streaming.ledger import build_version_changelog
from matchform.streaming.runner import start
from matchform.streaming.upserts import UpsertTable
from matchform.workspace import Workspace

_WEEK_KEYS = ("league", "week_start")

_INPUT_EXPRS = {
    "league": "league",
    "week_start": week_start("date"),
    "goals": "coalesce(home_goals, 0) + coalesce(away_goals, 0)",
    "xg": "coalesce(home_xg, 0) + coalesce(away_xg, 0)",
    "n_xg": "int(home_xg IS NOT NULL) + int(away_xg IS NOT NULL)",
}


class WeeklyTotals:
    """Maintains one row per league and Monday-to-Sunday week, based on the latest version of each match.

    A week's state holds running sums, from which superseded versions are subtracted. xG is summed as a decimal so
    that retractions leave no rounding error; only values that overflow the decimal type are summed as doubles.
    """

    def __init__(self, workspace: Workspace):
        self._checkpoint = workspace.checkpoint("weekly_totals")
        self.output = UpsertTable(workspace.table("weekly_totals"), _WEEK_KEYS)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming the feed."""
        deliveries = accepted(feed).selectExpr(
            "game_id", *DELIVERY_ORDER, *sql.alias_exprs(_INPUT_EXPRS)
        )
        changelog_df = build_version_changelog(
            deliveries, list(_INPUT_EXPRS), latest_wins=True
        )
        total_xg_expr = (
            "double(coalesce(sum(exact), 0)) + sum(if(exact IS NULL, sign * xg, 0))"
        )
        totals_df = (
            changelog_df.selectExpr(
                "*", "try_cast(sign * xg AS DECIMAL(28, 18)) AS exact"
            )
            .groupBy(*_WEEK_KEYS)
            .agg(
                F.expr("sum(sign) AS n_matches"),
                F.expr("sum(sign * goals) AS total_goals"),
                F.expr(f"try_divide({total_xg_expr}, sum(sign * n_xg)) AS mean_xg"),
            )
        )
        return start(
            totals_df, self._checkpoint, self.write_batch, every, output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return the current totals. Gameweeks are numbered on read, so a late week does not rewrite other rows."""
        weeks_df = rank_weeks(self.output.read().filter("n_matches > 0"))
        return weeks_df.select(
            *_WEEK_KEYS, "gameweek", "n_matches", "total_goals", "mean_xg"
        )

    def write_batch(self, totals_df: DataFrame, batch_name: str) -> None:
        """Upsert the weeks changed by a micro-batch."""
        self.output.write(materialize(totals_df), batch_name)
