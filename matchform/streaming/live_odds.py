"""Point-in-time odds based on team form, using only the matches delivered by the time of each request."""

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import islice
from statistics import fmean

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from matchform.ingest.feed import accepted
from matchform.operators.arrow_tasks import (
    Batches,
    map_to_records,
    iter_records,
    register_pickle_by_value,
)
from matchform.operators.known_by import point_in_time_join
from matchform.operators.lookup import lookup_join
from matchform.predictions.history import FORM_WINDOW
from matchform.predictions.odds import away_rate, with_outcome_probabilities
from matchform.settings import STATE_ROWS
from matchform.sources.scratch import materialize, materialize_with_metrics
from matchform.streaming.ledger import build_version_changelog
from matchform.streaming.runner import Relay
from matchform.streaming.upserts import UpsertTable
from matchform.workspace import Workspace

register_pickle_by_value(__name__)

# An event's ``sign`` marks it as a request (0), a match insertion (1) or a match retraction (-1). ``time`` is the
# kick-off time, and ``known`` is when the request was made or the match was fetched.
REQUEST_EVENT = 0

_TEAM_KEY_EXPR = "if(league IS NULL OR home_team IS NULL, NULL, to_json(struct(league, home_team))) AS team"
_RESPONSE_SCHEMA = "struct<fixture_id: long, n_matches: long, home_rate: double>"


class LiveOdds:
    """Maintains one response per request, based on the first delivered version of each match.

    State is keyed by home team and holds its matches and requests. The two streams are not synchronized, so a match
    fetched before a request may be processed after it, in which case the affected responses are updated. A team with
    more than ``STATE_ROWS`` events is a hot key, too large for one task. Its events are not kept in state, and its
    responses are computed from the event log by a distributed query.
    """

    def __init__(self, workspace: Workspace):
        self._checkpoint = workspace.checkpoint("live_odds")
        self.output = UpsertTable(workspace.table("live_odds"), ["fixture_id"])

    def start(
        self, feed: DataFrame, fixtures: DataFrame, every: str | None = None
    ) -> Relay:
        """Start consuming the match feed and the fixture requests."""
        match_columns = (
            "game_id",
            "league",
            "home_team",
            "date",
            "fetched_at",
            "home_xg",
        )
        matches = build_version_changelog(
            accepted(feed), match_columns, latest_wins=False
        ).selectExpr(
            _TEAM_KEY_EXPR,
            "sign",
            "date AS time",
            "game_id AS id",
            "fetched_at AS known",
            "home_xg",
        )
        requests = fixtures.selectExpr(
            _TEAM_KEY_EXPR,
            str(REQUEST_EVENT),
            "match_date",
            "fixture_id",
            "requested_at",
            "double(NULL)",
        )
        return Relay.start(
            matches.union(requests), self._checkpoint, _form, self.write_batch, every
        )

    def read(self) -> DataFrame:
        """Return the current response to each request."""
        return self.output.read()

    def write_batch(
        self, form_df: DataFrame, batch_name: str, read_log: Callable[[], DataFrame]
    ) -> None:
        """Upsert the responses to a micro-batch's requests and to earlier requests affected by its matches."""
        form_df, metrics = materialize_with_metrics(form_df, n_busy="count(busy_since)")
        rates_df = form_df.selectExpr("inline(answers)")
        if metrics["n_busy"]:
            rates_df = rates_df.union(
                _compute_form_from_log(
                    form_df.where("busy_since IS NOT NULL").drop("answers"), read_log()
                )
            )
        self.output.write(
            with_outcome_probabilities(rates_df, "home_rate", away_rate("home_rate")),
            batch_name,
        )


def _form(events: DataFrame) -> DataFrame:
    """Compute the form for each request. Requests with a null team key can have no matches, so they bypass state."""
    null_team_df = events.where("team IS NULL").selectExpr(
        "team", "NULL", f"array(CAST(struct(id, 0, NULL) AS {_RESPONSE_SCHEMA}))"
    )
    return _compute_form_by_team(events.where("team IS NOT NULL")).union(null_team_df)


def _compute_form_by_team(events: DataFrame) -> DataFrame:
    """Return the new or updated ``answers`` for each ``team`` in a micro-batch.

    For a hot key, return ``busy_since`` instead: the time from which its requests must be recomputed.
    """
    max_events = STATE_ROWS.of(events.sparkSession)

    def group_events_by_team(batches: Batches) -> Iterator[tuple]:
        event_counts = Counter()
        for batch in batches:
            by_team = defaultdict(list)
            for team, known_at, event in iter_records([batch]):
                by_team[team].append((known_at, event))
            for team, team_events in by_team.items():
                event_counts[team] += len(team_events)
                yield team, min(team_events)[0], (
                    [event for _, event in team_events]
                    if event_counts[team] <= max_events
                    else None
                )

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_events = state.get[0] if state.exists else []
        new_events = []
        known_times = []
        for pdf in pdfs:
            known_times.append(min(pdf["since"].tolist()))
            for chunk in pdf["events"].tolist():
                if (
                    stored_events is None
                    or chunk is None
                    or len(stored_events) + len(new_events) + len(chunk) > max_events
                ):
                    stored_events = None
                else:
                    new_events.extend(chunk)
        state.update(
            (None if stored_events is None else [*stored_events, *new_events],)
        )
        responses, recompute_from = (
            ([], min(known_times))
            if stored_events is None
            else (list(_get_updated_responses(stored_events, new_events)), None)
        )
        yield pd.DataFrame(
            {"team": key, "busy_since": [recompute_from], "answers": [responses]}
        )

    event_expr = "to_json(struct(sign, string(time) AS time, id, string(known) AS known, home_xg)) AS event"
    chunk_schema = StructType.fromDDL("team string, since string, events array<string>")
    by_team = map_to_records(
        events.selectExpr("team", "string(known)", event_expr),
        group_events_by_team,
        chunk_schema,
    ).groupBy("team")
    output_schema = f"team string, busy_since string, answers array<{_RESPONSE_SCHEMA}>"
    return by_team.applyInPandasWithState(
        update_state,
        output_schema,
        "events array<string>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _get_updated_responses(
    stored_events: list[str], new_events: list[str]
) -> Iterator[dict]:
    """Yield the responses that are added or changed by a team's new events."""
    events = json.loads(f"[{','.join([*stored_events, *new_events])}]")
    previous_form = _compute_request_form(events[: len(stored_events)])
    for fixture_id, (n_matches, rate) in _compute_request_form(events).items():
        if previous_form.get(fixture_id) != (n_matches, rate):
            yield {"fixture_id": fixture_id, "n_matches": n_matches, "home_rate": rate}


def _compute_request_form(events: list[dict]) -> dict[int, tuple[int, float | None]]:
    net_counts, form_by_fixture = Counter(), {}
    for event in events:
        net_counts[
            event.get("time"), event["id"], event["known"], event.get("home_xg")
        ] += event["sign"]
    matches = sorted(+net_counts, key=lambda match: match[:2])
    for request in (event for event in events if event["sign"] == REQUEST_EVENT):
        prior_matches = reversed(
            matches[: bisect_left(matches, (request.get("time", ""),))]
        )
        recent_xg = list(
            islice(
                (
                    xg
                    for _, _, known_at, xg in prior_matches
                    if known_at <= request["known"]
                ),
                FORM_WINDOW,
            )
        )
        non_null_xg = [xg for xg in recent_xg if xg is not None]
        form_by_fixture[request["id"]] = len(recent_xg), (
            fmean(non_null_xg) if non_null_xg else None
        )
    return form_by_fixture


def _compute_form_from_log(hot_teams_df: DataFrame, log_df: DataFrame) -> DataFrame:
    events = materialize(lookup_join(log_df, hot_teams_df, ["team"], "inner"))
    pending_df = events.where(
        f"sign = {REQUEST_EVENT} AND known >= CAST(busy_since AS TIMESTAMP_NTZ)"
    )
    requests = pending_df.selectExpr(
        "team", "id AS fixture_id", "time", "known"
    ).distinct()
    matches = (
        events.groupBy("team", "id", "time", "known", "home_xg")
        .agg(F.sum("sign").alias("net"))
        .where("net > 0")
    )
    id_and_time_columns = ("fixture_id", "time", "known"), ("id", "time", "known")
    joined_df = point_in_time_join(
        requests,
        materialize(matches),
        ["team"],
        *id_and_time_columns,
        ["home_xg"],
        FORM_WINDOW,
    )
    form_df = joined_df.groupBy("fixture_id").agg(
        F.count("*").alias("n_matches"), F.avg("home_xg").alias("home_rate")
    )
    return (
        requests.select("fixture_id")
        .join(form_df, "fixture_id", "left")
        .fillna({"n_matches": 0})
    )
