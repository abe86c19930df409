"""Reshape each match into two team rows, one per side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.functions.dates import season_label
from matchform.operators.ordered import OrderedGroups
from matchform.schema import METRICS
from matchform.sources.scratch import materialize

# The result from the home side's point of view, null if either score is unknown.
OUTCOME_EXPR = (
    "CASE WHEN home_goals > away_goals THEN 'win' WHEN home_goals = away_goals THEN 'draw' "
    "WHEN home_goals < away_goals THEN 'lose' END"
)


def team_rows(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows with ``is_home``, ``team``, ``opponent`` and both sides' metrics.

    Match-level columns are preserved. The opponent comes from the same input row, so no join
    is needed.
    """
    shared_cols = [
        name for name in matches.columns if not name.startswith(("home_", "away_"))
    ]
    return matches.selectExpr("*", "explode(array(true, false)) AS is_home").selectExpr(
        *shared_cols,
        "is_home",
        "if(is_home, home_team, away_team) AS team",
        "if(is_home, away_team, home_team) AS opponent",
        *(
            f"if(is_home, home_{metric}, away_{metric}) AS {metric}"
            for metric in METRICS
        ),
        *(
            f"if(is_home, away_{metric}, home_{metric}) AS opponent_{metric}"
            for metric in METRICS
        ),
    )


def mirrored_team_rows(matches: DataFrame) -> DataFrame:
    """Like ``team_rows``, but use the legacy positional pairing instead of the actual opponent.

    Teams with the same league and kick-off time are sorted by name, then the first is paired with the last,
    the second with the second to last, and so on. This is only guaranteed to be correct when the group has
    a single match; it exists to reproduce legacy results.
    """
    return _pair_by_position(matches).drop("_is_mispaired")


def build_mirrored_and_mispaired_rows(
    matches: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``mirrored_team_rows`` once and return all rows and the subset paired with a different match."""
    sides_df = materialize(_pair_by_position(matches))
    return sides_df.drop("_is_mispaired"), sides_df.filter("_is_mispaired").drop(
        "_is_mispaired"
    )


def summarize_mirror_pairing_errors(matches: DataFrame) -> DataFrame:
    """Summarize the positional pairing error rate and mean absolute opponent xG error per league and season."""
    return (
        _with_mirror_image(team_rows(matches), ["game_id", "xg"])
        .groupBy("league", F.expr(season_label("date")).alias("season"))
        .agg(
            F.count("*").alias("n_sides"),
            F.expr("count_if(paired.game_id != game_id) AS n_mispaired"),
            F.expr("count_if(paired.game_id != game_id) / count(*) AS mispaired_share"),
            F.expr("avg(abs(paired.xg - opponent_xg)) AS mean_xg_error"),
        )
    )


def _pair_by_position(matches: DataFrame) -> DataFrame:
    sides_df = team_rows(matches)
    opponent_exprs = {
        "opponent": "paired.team",
        **{f"opponent_{metric}": f"paired.{metric}" for metric in METRICS},
    }
    projection = (
        f"{opponent_exprs.get(name, name)} AS {name}" for name in sides_df.columns
    )
    paired_df = _with_mirror_image(sides_df, ["game_id", "team", *METRICS])
    return paired_df.selectExpr(
        *projection, "paired.game_id != game_id AS _is_mispaired"
    )


def _with_mirror_image(sides_df: DataFrame, columns: list[str]) -> DataFrame:
    """Add a ``paired`` struct with ``columns`` from the row at the mirrored position in the same kick-off group."""
    kickoff_groups = OrderedGroups.of(
        sides_df, ["league", "date"], ["team", "game_id", "NOT is_home"]
    )
    pair_window = (
        "PARTITION BY league, date, least(_place, _sides + 1 - _place) ORDER BY _place"
    )
    return (
        kickoff_groups.number(sides_df, "_place", size="_sides")
        .selectExpr("*", f"{sql.struct(columns)} AS _own")
        .selectExpr(
            *sides_df.columns,
            f"coalesce(lead(_own) OVER ({pair_window}), lag(_own) OVER ({pair_window})) AS paired",
        )
    )
