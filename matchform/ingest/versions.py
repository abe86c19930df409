"""Version history of the provider's match data, as a type 2 slowly changing dimension (SCD)."""

from datetime import date

from pyspark.sql import DataFrame

from matchform.functions import sql
from matchform.ingest.feed import accepted
from matchform.operators.ordered import OrderedGroups, PreviousValue
from matchform.operators.top import deduplicate_by_key
from matchform.schema import MATCH_COLUMNS
from matchform.sources.scratch import materialize


def build_version_history(feed: DataFrame) -> DataFrame:
    """Return one row per match and ``version``, valid from the poll that introduced it until the poll that changed it.

    Only the last delivery of a match in each poll is used. Absence from a poll does not close a version, and
    reverting to earlier values opens a new one. ``n_polls`` counts the polls that contained the version, and
    ``n_changed`` counts the columns that differ from the previous version.
    """
    snapshots = materialize(
        deduplicate_by_key(accepted(feed), ["game_id", "fetched_at"], ["delivery_id"])
    )
    oldest_first = OrderedGroups.of(snapshots, ["game_id"], ["fetched_at"])
    with_previous = oldest_first.number(
        oldest_first.trailing(
            snapshots, {"was": PreviousValue(sql.struct(MATCH_COLUMNS))}
        ),
        "poll_no",
        "n_views",
    )
    n_changed_expr = " + ".join(
        f"int(NOT ({name} <=> was.{name}))" for name in MATCH_COLUMNS
    )
    with_change_count = with_previous.selectExpr(
        "*", f"if(poll_no = 1, 0, {n_changed_expr}) AS n_changed"
    ).drop("was")
    version_starts = materialize(
        with_change_count.filter("poll_no = 1 OR n_changed > 0")
    )

    newest_first = OrderedGroups.of(version_starts, ["game_id"], ["-poll_no"])
    with_next = newest_first.trailing(
        version_starts,
        {"successor": PreviousValue(sql.struct(["fetched_at", "poll_no"]))},
    )
    return newest_first.number(with_next, "age", "n_versions").selectExpr(
        *MATCH_COLUMNS,
        "int(n_versions + 1 - age) AS version",
        "fetched_at AS valid_from",
        "successor.fetched_at AS valid_to",
        "coalesce(successor.poll_no, n_views + 1) - poll_no AS n_polls",
        "n_changed",
    )


def get_snapshot_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each match that was valid at ``as_of``."""
    as_of_expr = sql.timestamp(as_of)
    return history.filter(
        f"valid_from <= {as_of_expr} AND (valid_to IS NULL OR valid_to > {as_of_expr})"
    ).select(*MATCH_COLUMNS)
