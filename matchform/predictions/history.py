"""Point-in-time lookups of match history for fixtures.

Only matches dated strictly before ``match_date`` are used, so a date without a time excludes all matches on
that day. A team's home and away matches are separate histories. Leagues and team names must match exactly,
and a null league, name or date never matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.concurrency import run_concurrently
from matchform.features.sides import team_rows
from matchform.functions import sql
from matchform.operators.asof import LATEST, asof_join
from matchform.operators.lookup import WORD_BYTES, lookup_join
from matchform.operators.ordered import TrailingAggregate
from matchform.predictions.odds import AWAY_FACTOR, away_rate
from matchform.schema import LEAGUE_KEY, TEAM_VENUE_KEY, feature_columns
from matchform.sources.scratch import materialize, materialize_with_metrics

FIXTURE_COLUMNS = ("fixture_id", "league", "home_team", "away_team", "match_date")
FIXTURE_ORDER = ("match_date", "fixture_id")
MATCH_ORDER = ("date", "game_id")

# Number of home matches in the rolling xG average used for odds, and number of recent matches to return.
FORM_WINDOW = 4
RECENT_MATCHES = 8

NO_HOME_HISTORY = "no_home_history"
NO_AWAY_HISTORY = "no_away_history"


def get_previous_gameweek(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the gameweek and date of the latest prior match in each fixture's league, defaulting to gameweek 1."""
    probes = fixtures.select("league", *FIXTURE_ORDER)
    history = matches.select("league", *MATCH_ORDER, "gameweek")
    return asof_join(
        probes, history, LEAGUE_KEY, FIXTURE_ORDER, MATCH_ORDER, ["gameweek", "date"]
    ).selectExpr(
        "fixture_id",
        f"coalesce({LATEST}.gameweek, 1) AS gameweek",
        f"{LATEST}.date AS last_match_date",
    )


def summarize_venue_history(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Return, per fixture, each side's prior match count at its venue and the latest match's ID, date and xG."""
    sides = team_rows(matches).select(*TEAM_VENUE_KEY, *MATCH_ORDER, "xg")
    fields = {"game_id": "game_id", "last_date": "date", "last_xg": "xg"}
    columns = []
    for side in ("home", "away"):
        columns.append(f"coalesce({side}.history, 0) AS {side}_history")
        columns += [
            f"{side}.{field} AS {side}_{name}" for name, field in fields.items()
        ]
    joined = _lookup_latest_at_venue(
        fixtures, sides, columns=list(fields.values()), count="history"
    )
    return _pivot_sides(joined).selectExpr("fixture_id", *columns)


def get_recent_matches(
    fixtures: DataFrame, matches: DataFrame, n_matches: int = RECENT_MATCHES
) -> DataFrame:
    """Return each side's most recent prior matches at its venue, one per row, with ``recency`` 1 for the latest."""
    fields = {name: name for name in ("game_id", "date", "opponent")}
    fields |= {
        "goals": "goals",
        "goals_conceded": "opponent_goals",
        "xg": "xg",
        "xg_conceded": "opponent_xg",
    }
    sides = team_rows(matches).select(*TEAM_VENUE_KEY, *fields.values())
    sortable_struct = sql.struct({name: name for name in MATCH_ORDER} | fields)
    recent_agg = TrailingAggregate(f"collect_list({sortable_struct})", n_matches)
    return (
        _lookup_latest_at_venue(fixtures, sides, trailing={"recent": recent_agg})
        .selectExpr(
            "fixture_id",
            "is_home",
            f"posexplode(sort_array({LATEST}.recent, false)) AS (age, played)",
        )
        .selectExpr(
            "fixture_id",
            "is_home",
            "age + 1 AS recency",
            *(f"played.{name}" for name in fields),
        )
    )


def find_fixtures_without_history(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the fixtures that cannot be scored, with a ``reason`` column. The home side is checked first."""
    first_match_dates = (
        team_rows(matches).groupBy(*TEAM_VENUE_KEY).agg(F.min("date").alias("debut"))
    )
    return (
        lookup_join(explode_fixture_sides(fixtures), first_match_dates, TEAM_VENUE_KEY)
        .filter("(debut < match_date) IS NOT TRUE")
        .groupBy(*FIXTURE_COLUMNS)
        .agg(
            F.expr(
                f"if(bool_or(is_home), '{NO_HOME_HISTORY}', '{NO_AWAY_HISTORY}') AS reason"
            )
        )
    )


def build_model_inputs(
    fixtures: DataFrame, modeling: DataFrame, gameweek_starts: DataFrame | None = None
) -> DataFrame:
    """Join every fixture to its model features from a materialized modeling table.

    Unprefixed features come from the home team's latest home row and ``away_rolling_`` features from the away
    team's latest away row, identified by ``home_game_id`` and ``away_game_id``. ``reason`` is null if both rows
    exist and the fixture can be scored. ``gameweek_starts`` is the output of ``get_gameweek_starts`` for the
    full leagues, and is required if ``modeling`` contains only a subset of their teams.

    The as-of joins run on IDs only. Only the matched rows are fetched, and features are joined last.
    """
    ids, gameweeks = run_concurrently(
        modeling.sparkSession,
        lambda: _lookup_latest_game_ids(fixtures, modeling),
        lambda: get_previous_gameweek(
            fixtures,
            (
                materialize(get_gameweek_starts(modeling))
                if gameweek_starts is None
                else gameweek_starts
            ),
        ),
    )
    ids, metrics = materialize_with_metrics(
        ids.join(gameweeks, "fixture_id"), n_rows="count(*)"
    )
    home_features = {
        name: name for name in feature_columns(modeling) if name != "gameweek"
    }
    away_features = {
        f"away_{name}": name for name in home_features if name.startswith("rolling_")
    }
    # Each side fetches at most one row per fixture, which bounds the lookup sizes without measuring them.
    inputs = ids
    column_bytes = WORD_BYTES * metrics["n_rows"]
    for key, venue_filter, features in (
        ("home_game_id", "is_home", home_features),
        ("away_game_id", "NOT is_home", away_features),
    ):
        feature_rows = modeling.filter(venue_filter).selectExpr(
            f"game_id AS {key}", *sql.alias_exprs(features)
        )
        matched_rows = lookup_join(
            feature_rows, ids.select(key).distinct(), [key], "left_semi", column_bytes
        )
        inputs = lookup_join(
            inputs,
            matched_rows,
            [key],
            "left",
            column_bytes * len(feature_rows.columns),
        )
    reason = f"if(home_game_id IS NULL, '{NO_HOME_HISTORY}', if(away_game_id IS NULL, '{NO_AWAY_HISTORY}', NULL))"
    return inputs.selectExpr(
        *FIXTURE_COLUMNS,
        f"{reason} AS reason",
        "home_game_id",
        "away_game_id",
        "gameweek",
        *home_features,
        *away_features,
    )


def get_gameweek_starts(modeling: DataFrame) -> DataFrame:
    """Return the start of each gameweek. It applies from its first match onward, so as-of lookups need only this."""
    return modeling.groupBy("league", "gameweek").agg(
        *(F.min(name).alias(name) for name in MATCH_ORDER)
    )


def with_form_rates(
    probes: DataFrame,
    matches: DataFrame,
    probe_order: tuple[str, str] = FIXTURE_ORDER,
    window: int = FORM_WINDOW,
    away_factor: float = AWAY_FACTOR,
) -> DataFrame:
    """Add ``home_rate``, the home team's mean xG over its latest prior home matches, and the derived ``away_rate``."""
    join_keys = ("league", "home_team")
    history = matches.select(*join_keys, *MATCH_ORDER, "home_xg")
    form_aggs = {"rate": TrailingAggregate("avg(home_xg)", window)}
    joined = asof_join(
        probes, history, join_keys, probe_order, MATCH_ORDER, trailing=form_aggs
    )
    rate = f"{LATEST}.rate"
    return joined.selectExpr(
        *probes.columns,
        f"{rate} AS home_rate",
        f"{away_rate(rate, away_factor)} AS away_rate",
    )


def explode_fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture into a home row and an away row, adding ``is_home`` and ``team``."""
    sides = fixtures.selectExpr(
        *FIXTURE_COLUMNS, "explode(array(true, false)) AS is_home"
    )
    return sides.selectExpr("*", "if(is_home, home_team, away_team) AS team")


def _lookup_latest_at_venue(
    fixtures: DataFrame, sides: DataFrame, **asof_kwargs
) -> DataFrame:
    """Look up both sides of every fixture in a single as-of join."""
    return asof_join(
        explode_fixture_sides(fixtures),
        sides,
        TEAM_VENUE_KEY,
        FIXTURE_ORDER,
        MATCH_ORDER,
        **asof_kwargs,
    )


def _lookup_latest_game_ids(fixtures: DataFrame, modeling: DataFrame) -> DataFrame:
    """Return one row per fixture with the ``home_game_id`` and ``away_game_id`` of each side's latest prior row."""
    joined = _lookup_latest_at_venue(
        fixtures, modeling.select(*TEAM_VENUE_KEY, *MATCH_ORDER), columns=["game_id"]
    )
    return joined.groupBy(*FIXTURE_COLUMNS).agg(
        F.expr(f"max(if(is_home, {LATEST}.game_id, NULL)) AS home_game_id"),
        F.expr(f"max(if(is_home, NULL, {LATEST}.game_id)) AS away_game_id"),
    )


def _pivot_sides(joined: DataFrame) -> DataFrame:
    """Pivot the per-side lookup results into one row per fixture, with ``home`` and ``away`` structs."""
    return joined.groupBy("fixture_id").agg(
        *(F.first(name).alias(name) for name in FIXTURE_COLUMNS[1:]),
        F.max_by(LATEST, "is_home").alias("home"),
        F.min_by(LATEST, "is_home").alias("away"),
    )
