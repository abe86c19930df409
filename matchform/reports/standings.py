"""League tables based on xG for and against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.features.modeling import (
    EFFICIENCY_PROJECTION,
    EFFICIENCY_INPUTS,
    EFFICIENCY_WINDOW,
)
from matchform.features.sides import team_rows
from matchform.functions.dates import season_label
from matchform.operators.ordered import OrderedGroups
from matchform.operators.top import top_n_per_key
from matchform.predictions.odds import with_outcome_probabilities
from matchform.schema import LEAGUE_KEY, PLAYING_ORDER, TEAM_KEY
from matchform.sources.scratch import materialize

POINTS_PER_WIN = 3

# Overperformance is rounded to this many decimals for ranking, and ties are broken by team name.
TIE_DECIMALS = 9

HAS_VALID_XG = "home_xg >= 0 AND away_xg >= 0"


def rank_current_form(matches: DataFrame, window: int = EFFICIENCY_WINDOW) -> DataFrame:
    """Compute each team's efficiency over its latest matches and rank it within its league by xG overperformance."""
    form = materialize(
        top_n_per_key(
            team_rows(matches), TEAM_KEY, PLAYING_ORDER, window, "age", last=True
        )
        .groupBy(*TEAM_KEY)
        .agg(
            F.max("date").alias("last_date"),
            F.count("*").alias("n_matches"),
            *(F.avg(name).alias(f"mean_{name}") for name in EFFICIENCY_INPUTS),
        )
        .selectExpr(*TEAM_KEY, "last_date", "n_matches", *EFFICIENCY_PROJECTION)
    )
    order_by = [
        "xg_overperformance IS NULL",
        f"0 - round(xg_overperformance, {TIE_DECIMALS})",
        "team",
    ]
    return OrderedGroups.of(form, LEAGUE_KEY, order_by).number(form, "form_rank")


def expected_points(matches: DataFrame) -> DataFrame:
    """Return actual points and xG-based expected points per league, season and team."""
    played = matches.filter(
        f"{HAS_VALID_XG} AND home_goals IS NOT NULL AND away_goals IS NOT NULL"
    )
    wins = "count_if(goals > opponent_goals)"
    draws = "count_if(goals = opponent_goals)"
    win_probability = "if(is_home, win_probability, lose_probability)"
    return (
        team_rows(with_outcome_probabilities(played, "home_xg", "away_xg"))
        .groupBy("league", F.expr(season_label("date")).alias("season"), "team")
        .agg(
            F.count("*").alias("played"),
            F.expr(f"{POINTS_PER_WIN} * {wins} + {draws} AS points"),
            F.sum("xg").alias("xg_for"),
            F.sum("opponent_xg").alias("xg_against"),
            F.expr(
                f"sum({POINTS_PER_WIN} * {win_probability} + draw_probability) AS expected_points"
            ),
        )
    )
