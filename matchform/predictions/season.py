"""Monte Carlo simulation of a season's remaining fixtures.

A match's simulated results depend only on the seed and the pairing, so every task draws the same samples for it.
A league's teams can therefore be simulated in separate shards, which exchange only each run's max and min points.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.features.sides import team_rows
from matchform.functions import sql
from matchform.functions.dates import season_start_literal, season_start_year
from matchform.ingest.feed import filter_by_season_range
from matchform.operators.arrow_tasks import (
    Batches,
    map_to_records,
    iter_records,
    register_pickle_by_value,
)
from matchform.operators.lookup import lookup_join, total_bytes_expr
from matchform.predictions.history import with_form_rates
from matchform.predictions.odds import (
    OUTCOMES,
    PROBABILITY_COLUMNS,
    with_outcome_probabilities,
)
from matchform.schema import LEAGUE_KEY, TEAM_KEY
from matchform.settings import GROUP_CELLS
from matchform.sources.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

WIN_POINTS, DRAW_POINTS = 3, 1

# Drop matches whose outcome probabilities sum to less than this: their goal rate is far outside the modeled scores.
MIN_TOTAL = 1e-9

_PAIRING_KEYS = ["league", "home_team", "away_team"]
_SHARD_KEYS = ("league", "shard")


def forecast_season(
    fixtures: DataFrame, matches: DataFrame, season: int, n_runs: int, seed: int
) -> DataFrame:
    """Return each team's points, remaining match count, expected points and title and last-place probabilities.

    Only teams that have played in the season are included. Remaining matches are their requested pairings with no
    result yet, simulated with end-of-season form-based odds. Teams tied for first or last split that run equally.
    """
    if n_runs < 1:
        raise ValueError("A simulation needs at least one run")
    played = filter_by_season_range(matches, season, season).filter(
        "home_goals IS NOT NULL AND away_goals IS NOT NULL"
    )
    points_expr = f"sum(if(goals > opponent_goals, {WIN_POINTS}, if(goals = opponent_goals, {DRAW_POINTS}, 0))) AS points"
    teams = team_rows(played).groupBy(*TEAM_KEY).agg(F.expr(points_expr))
    teams, metrics = materialize_with_metrics(teams, n_bytes=total_bytes_expr(teams))

    requested = fixtures.filter(
        f"{season_start_year('match_date')} = {season} AND home_team != away_team"
    ).select(*_PAIRING_KEYS)
    pairings = requested.distinct().join(
        played.select(*_PAIRING_KEYS).distinct(), _PAIRING_KEYS, "left_anti"
    )
    for side in ("home_team", "away_team"):
        known_teams = teams.selectExpr("league", f"team AS {side}")
        pairings = lookup_join(
            pairings, known_teams, ["league", side], "left_semi", metrics["n_bytes"]
        )
    remaining_sides = _build_remaining_sides(materialize(pairings), matches, season)
    entries = materialize(teams.unionByName(remaining_sides, allowMissingColumns=True))

    expected_points_expr = f"sum(points) + coalesce(sum({WIN_POINTS} * if(is_home, win, lose) + {DRAW_POINTS} * draw), 0)"
    standings = entries.groupBy(*TEAM_KEY).agg(
        F.sum("points").alias("points"),
        F.count("pairing").alias("n_remaining"),
        F.expr(expected_points_expr).alias("expected_points"),
    )
    return standings.join(
        _compute_finish_probabilities(entries, teams, n_runs, seed), list(TEAM_KEY)
    )


def _build_remaining_sides(
    pairings: DataFrame, matches: DataFrame, season: int
) -> DataFrame:
    """Return both sides of each pairing with odds, with the home side's ``win``, ``draw`` and ``lose`` probabilities."""
    probes = pairings.selectExpr(
        *_PAIRING_KEYS,
        f"{season_start_literal(season + 1)} AS match_date",
        f"xxhash64({', '.join(_PAIRING_KEYS)}) AS pairing",
    )
    odds = with_outcome_probabilities(
        with_form_rates(probes, matches, ("match_date", "pairing"))
    )
    total = " + ".join(PROBABILITY_COLUMNS)
    probabilities = {
        outcome: f"try_divide({outcome}_probability, {total})" for outcome in OUTCOMES
    } | {"total": total}
    venues = {"team": "home_team", "is_home": "true"}, {
        "team": "away_team",
        "is_home": "false",
    }
    sides_expr = sql.explode_records(venue | probabilities for venue in venues)
    return (
        odds.selectExpr("league", "pairing", sides_expr)
        .filter(f"total >= {MIN_TOTAL}")
        .drop("total")
    )


def _compute_finish_probabilities(
    entries: DataFrame, teams: DataFrame, n_runs: int, seed: int
) -> DataFrame:
    teams_per_shard = max(1, GROUP_CELLS.of(entries.sparkSession) // n_runs)
    shard_counts = teams.groupBy("league").agg(
        F.expr(f"ceil(count(*) / {teams_per_shard}) AS n_shards")
    )
    sharded = lookup_join(entries, shard_counts, LEAGUE_KEY).selectExpr(
        "*", "pmod(xxhash64(team), n_shards) AS shard"
    )

    def compute_shard_extremes(shard: pa.Table) -> pa.Table:
        extremes = _compute_extremes(_simulate_final_points(shard, n_runs, seed)[1])
        return shard.select(["league", "n_shards"])[:1].append_column(
            "extremes", pa.array([extremes.ravel()])
        )

    def merge_league_extremes(batches: Batches) -> Iterator[tuple]:
        for league_key, shards in groupby(iter_records(batches), itemgetter(0, 1)):
            yield *league_key, reduce(
                _merge_extremes, (flat.reshape(2, 2, n_runs) for *_, flat in shards)
            )

    def compute_shard_probabilities(
        shard: pa.Table, league_extremes: pa.Table
    ) -> pa.Table:
        team_names, points = _simulate_final_points(shard, n_runs, seed)
        maxima, tie_counts = (
            league_extremes["extremes"].to_numpy()[0].reshape(2, 2, n_runs)
            if len(league_extremes)
            else _compute_extremes(points)
        )
        title_prob, last_prob = (
            ((sign * points == maximum) / n_tied).mean(axis=1)
            for sign, maximum, n_tied in zip((1, -1), maxima, tie_counts)
        )
        columns = {"league": shard["league"][: len(team_names)], "team": team_names}
        return pa.table(
            columns | {"title_probability": title_prob, "last_probability": last_prob}
        )

    multi_shard_groups = sharded.filter("n_shards > 1").groupBy(*_SHARD_KEYS)
    partial = multi_shard_groups.applyInArrow(
        compute_shard_extremes, "league STRING, n_shards BIGINT, extremes ARRAY<BIGINT>"
    )
    merged = map_to_records(
        partial.repartition("league").sortWithinPartitions("league"),
        merge_league_extremes,
        partial.schema,
    )
    replicated = merged.selectExpr(
        "league", "explode(sequence(0, n_shards - 1)) AS shard", "extremes"
    )
    cogrouped = sharded.groupBy(*_SHARD_KEYS).cogroup(replicated.groupBy(*_SHARD_KEYS))
    return cogrouped.applyInArrow(
        compute_shard_probabilities,
        "league STRING, team STRING, title_probability DOUBLE, last_probability DOUBLE",
    )


def _simulate_final_points(
    shard: pa.Table, n_runs: int, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the shard's team names and their final points as a teams-by-runs matrix."""
    teams = shard["team"].combine_chunks().dictionary_encode()
    points = np.zeros((len(teams.dictionary), n_runs), np.int64)
    for team_idx, entry in zip(teams.indices.to_pylist(), shard.to_pylist()):
        if entry["pairing"] is None:
            points[team_idx] += entry["points"]
            continue
        samples = np.random.default_rng(
            [seed % 2**64, entry["pairing"] % 2**64]
        ).random(n_runs)
        home_wins = samples < entry["win"]
        away_wins = samples >= 1 - entry["lose"]
        wins = home_wins if entry["is_home"] else away_wins
        points[team_idx] += wins * np.int8(WIN_POINTS) + (
            home_wins == away_wins
        ) * np.int8(DRAW_POINTS)
    return teams.dictionary, points


def _compute_extremes(points: np.ndarray) -> np.ndarray:
    """Return the per-run maxima of the points and the negated points, and the number of teams tied at each."""
    signed_points = np.stack([points, -points])
    maxima = signed_points.max(axis=1)
    return np.stack([maxima, (signed_points == maxima[:, None]).sum(axis=1)])


def _merge_extremes(*extremes: np.ndarray) -> np.ndarray:
    maxima = np.max([shard_maxima for shard_maxima, _ in extremes], axis=0)
    return np.stack(
        [
            maxima,
            sum(
                tie_counts * (shard_maxima == maxima)
                for shard_maxima, tie_counts in extremes
            ),
        ]
    )
