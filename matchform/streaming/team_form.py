"""Current home and away form of each team, updated incrementally as matches arrive."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.features.modeling import get_form_inputs
from matchform.features.sides import team_rows
from matchform.functions import sql
from matchform.ingest.feed import accepted
from matchform.operators.lookup import lookup_join
from matchform.operators.top import top_n_per_key
from matchform.schema import MATCH_COLUMNS, METRICS, TEAM_VENUE_KEY, WINDOW_SIZES
from matchform.sources.scratch import materialize_with_metrics
from matchform.streaming.entries import decode_content, encode_entry
from matchform.streaming.latest_few import track_latest_entries
from matchform.streaming.ledger import build_version_changelog
from matchform.streaming.runner import Relay
from matchform.streaming.upserts import UpsertTable
from matchform.workspace import Workspace

_TEAM_KEY_SCHEMA = "league string, team string, is_home boolean"
_TEAM_MATCH_SCHEMA = ", ".join(
    [
        "game_id long",
        "date timestamp_ntz",
        *(f"{m} double, opponent_{m} double" for m in METRICS),
    ]
)


class TeamForm:
    """Maintains one row per team and venue, based on the first delivered version of each match.

    A team's state holds its match count and its most recent matches. New matches are inserted in date order however
    late they arrive, and a version superseded by an earlier delivery is retracted.
    """

    def __init__(self, workspace: Workspace, windows: Sequence[int] = WINDOW_SIZES):
        self._checkpoint = workspace.checkpoint("team_form")
        self._windows = windows
        self.output = UpsertTable(workspace.table("team_form"), TEAM_VENUE_KEY)

    def start(self, feed: DataFrame, every: str | None = None) -> Relay:
        """Start consuming the feed."""

        def track_recent_matches(changelog_df: DataFrame) -> DataFrame:
            return track_latest_entries(
                _key_changes_by_team(changelog_df), max(self._windows)
            )

        changelog_df = build_version_changelog(
            accepted(feed), MATCH_COLUMNS, latest_wins=False
        )
        return Relay.start(
            changelog_df,
            self._checkpoint,
            track_recent_matches,
            self.write_batch,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current form of each team and venue."""
        return self.output.read().filter("n_matches > 0")

    def write_batch(
        self, teams_df: DataFrame, batch_name: str, read_log: Callable[[], DataFrame]
    ) -> None:
        """Upsert the form of the teams changed by a micro-batch."""
        teams_df, metrics = materialize_with_metrics(
            teams_df, n_short="count_if(is_short)"
        )
        if metrics["n_short"]:
            backfilled_df = self._looked_up(
                teams_df.filter("is_short").select("key", "n_entries"), read_log()
            )
            teams_df = (
                teams_df.filter("NOT is_short")
                .drop("is_short")
                .unionByName(backfilled_df)
            )
        self.output.write(self._form(teams_df), batch_name)

    def _looked_up(self, teams_df: DataFrame, log_df: DataFrame) -> DataFrame:
        team_changes_df = lookup_join(
            _key_changes_by_team(log_df), teams_df.select("key"), ["key"], "left_semi"
        )
        active_df = (
            team_changes_df.groupBy("key", "entry")
            .agg(F.sum("sign").alias("net"))
            .filter("net > 0")
        )
        latest_by_key = top_n_per_key(
            active_df, ["key"], ["entry"], max(self._windows), "age", last=True
        ).groupBy("key")
        return teams_df.join(
            latest_by_key.agg(
                F.expr("sort_array(collect_list(entry), false) AS entries")
            ),
            "key",
            "left",
        )

    def _form(self, teams_df: DataFrame) -> DataFrame:
        form_inputs = get_form_inputs(self._windows)
        agg_exprs = {
            f"last_{name}": f"max(if(age = 0, {name}, NULL))"
            for name in ("game_id", "date")
        }
        agg_exprs |= {
            name: f"avg(if(age < {size}, {source}, NULL))"
            for name, (source, size) in form_inputs.items()
        }
        return (
            teams_df.selectExpr(
                "key",
                "n_entries AS n_matches",
                "posexplode_outer(entries) AS (age, entry)",
            )
            .select(
                "*",
                F.inline(
                    F.array(
                        decode_content("entry", StructType.fromDDL(_TEAM_MATCH_SCHEMA))
                    )
                ),
            )
            .groupBy("key", "n_matches")
            .agg(F.expr(f"{sql.struct(agg_exprs)} AS figures"))
            .selectExpr(
                f"inline(array(from_json(key, '{_TEAM_KEY_SCHEMA}')))",
                "n_matches",
                "figures.*",
            )
        )


def _key_changes_by_team(changelog_df: DataFrame) -> DataFrame:
    key = F.to_json(F.struct(*TEAM_VENUE_KEY))
    entry = encode_entry("date", "game_id", StructType.fromDDL(_TEAM_MATCH_SCHEMA))
    return team_rows(changelog_df).select(
        key.alias("key"), entry.alias("entry"), "sign"
    )
