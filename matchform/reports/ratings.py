"""Attack and defence ratings that adjust a team's xG for opponent strength.

A side's xG is modeled as the league's mean xG times its attack times the opponent's defence. The two
ratings are fitted alternately, each smoothed with one extra, league-average match::

    attack  = (xG for     / mean xG + 1) / (sum of the opponents' defences + 1)
    defence = (xG against / mean xG + 1) / (sum of the opponents' attacks  + 1)
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.functions.dates import season_label
from matchform.operators.arrow_tasks import register_pickle_by_value
from matchform.operators.lookup import (
    lookup_join,
    split_by_group_size,
    total_bytes_expr,
)
from matchform.reports.standings import HAS_VALID_XG
from matchform.sources.scratch import materialize

register_pickle_by_value(__name__)

ITERATIONS = 10

_COMPETITION_KEYS = ("league", "season")
_RATINGS_SCHEMA = "league STRING, season STRING, team STRING, played BIGINT, attack DOUBLE, defence DOUBLE"


def compute_team_ratings(matches: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute ratings per league, season and team. Both ratings are positive, and a lower ``defence`` is better.

    A league's season normally fits in one task's memory, so all its iterations run after a single shuffle.
    Larger groups fall back to iterative joins.
    """
    if iterations < 1:
        raise ValueError("Ratings need at least one iteration")
    games = matches.filter(HAS_VALID_XG).selectExpr(
        "league",
        f"{season_label('date')} AS season",
        "home_team",
        "away_team",
        "home_xg",
        "away_xg",
    )
    small_groups, large_groups = split_by_group_size(
        games, _COMPETITION_KEYS, cells_per_row=len(games.columns)
    )
    ratings = small_groups.groupBy(*_COMPETITION_KEYS).applyInArrow(
        lambda group: _compute_ratings_in_memory(group, iterations), _RATINGS_SCHEMA
    )
    return (
        ratings
        if large_groups is None
        else ratings.unionByName(_compute_ratings_with_joins(large_groups, iterations))
    )


def _compute_ratings_in_memory(games: pa.Table, iterations: int) -> pa.Table:
    encoded_teams = pa.concat_arrays(
        [*games["home_team"].chunks, *games["away_team"].chunks]
    ).dictionary_encode()
    team_idx = encoded_teams.indices.to_numpy()
    opponent_idx = np.roll(team_idx, games.num_rows)
    xg = np.concatenate([games["home_xg"].to_numpy(), games["away_xg"].to_numpy()])
    scored, conceded = (
        np.bincount(idx, xg) / (xg.mean() or 1.0) for idx in (team_idx, opponent_idx)
    )

    defence = np.ones(len(scored))
    for _ in range(iterations):
        attack = (scored + 1) / (np.bincount(team_idx, defence[opponent_idx]) + 1)
        defence = (conceded + 1) / (np.bincount(team_idx, attack[opponent_idx]) + 1)
    key_columns = {
        name: pa.repeat(games[name][0], len(scored)) for name in _COMPETITION_KEYS
    }
    team_columns = {
        "team": encoded_teams.dictionary,
        "played": np.bincount(team_idx),
        "attack": attack,
        "defence": defence,
    }
    # Ratings are undefined when all xG values are zero, so return no rows in that case.
    return pa.table(key_columns | team_columns).slice(0, len(scored) if xg.any() else 0)


def _compute_ratings_with_joins(games: DataFrame, iterations: int) -> DataFrame:
    sides_expr = sql.explode_records(
        {
            "team": f"{side}_team",
            "opponent": f"{other_side}_team",
            "xg": f"{side}_xg",
            "opponent_xg": f"{other_side}_xg",
        }
        for side, other_side in (("home", "away"), ("away", "home"))
    )
    sides = games.selectExpr(*_COMPETITION_KEYS, sides_expr)
    means = (
        sides.groupBy(*_COMPETITION_KEYS)
        .agg(F.avg("xg").alias("mean_xg"))
        .filter("mean_xg > 0")
    )
    matchups = materialize(
        lookup_join(sides, means, _COMPETITION_KEYS, "inner")
        .groupBy(*_COMPETITION_KEYS, "team", "opponent")
        .agg(
            F.count("*").alias("played"),
            F.expr("sum(xg / mean_xg) AS scored"),
            F.expr("sum(opponent_xg / mean_xg) AS conceded"),
        )
    )

    # Every attack or defence update covers the same teams, so measure the lookup table's size once.
    teams = matchups.selectExpr(*_COMPETITION_KEYS, "team", "1D AS rating").distinct()
    n_bytes = teams.selectExpr(total_bytes_expr(teams)).first()[0]

    def update_ratings(xg_column: str, opponent_ratings: DataFrame | None) -> DataFrame:
        if opponent_ratings is None:
            rated_matchups = matchups.withColumn("rating", F.lit(1.0))
        else:
            opponents = opponent_ratings.selectExpr(
                *_COMPETITION_KEYS, "team AS opponent", "rating"
            )
            rated_matchups = lookup_join(
                matchups, opponents, [*_COMPETITION_KEYS, "opponent"], "inner", n_bytes
            )
        return rated_matchups.groupBy(*_COMPETITION_KEYS, "team").agg(
            F.sum("played").alias("played"),
            F.expr(f"(sum({xg_column}) + 1) / (sum(played * rating) + 1) AS rating"),
        )

    defence = None
    for _ in range(iterations):
        attack = update_ratings("scored", defence)
        defence = materialize(update_ratings("conceded", attack))
    return attack.withColumnRenamed("rating", "attack").join(
        defence.selectExpr(*_COMPETITION_KEYS, "team", "rating AS defence"),
        [*_COMPETITION_KEYS, "team"],
    )
