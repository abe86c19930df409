"""Tests against hand-calculated features and odds for six synthetic matches.

The matches cover simultaneous kick-offs, a goalless draw, zero xG, a Sunday/Monday week boundary, and a season boundary.
"""

import math
from datetime import date, datetime

import pytest

from matchform.features.modeling import modeling_table
from matchform.plans.catalog import QUERIES
from matchform.predictions.history import build_model_inputs
from matchform.sources.landed import FIXTURES, STORED_MATCHES
from tests import brute_force, made_up
from tests.helpers import collect_tuples

# Game ID, kick-off, then home and away teams, goals and xG.
MATCHES = [
    (1, "2024-08-17 15:00", "A", "B", 2, 1, 1.5, 0.5),
    (2, "2024-08-17 15:00", "C", "D", 0, 0, 1.0, 2.0),
    (3, "2024-08-25 16:00", "B", "C", 1, 3, 0.0, 2.5),
    (4, "2024-08-26 20:00", "D", "A", 2, 0, 1.25, 0.25),
    (5, "2024-09-14 15:00", "A", "C", 1, 1, 2.5, 1.0),
    (6, "2025-08-16 15:00", "A", "D", 4, 0, 3.5, 0.5),
]

FEATURES = (
    "gameweek",
    "rolling_xg_4",
    "rolling_xg_conceded_4",
    "relative_goals",
    "offensive_efficiency",
    "defensive_efficiency",
    "xg_overperformance",
)
EXPECTED_FEATURES = {
    (1, "A"): (1, 1.5, 0.5, 2.0, 1.333333, 2.0, 0.5),
    (4, "A"): (3, 0.25, 1.25, 0.0, 1.142857, 1.714286, 0.125),
    (5, "A"): (4, 2.0, 0.75, 1.0, 0.705882, 1.454545, -0.416667),
    (6, "A"): (5, 2.5, 0.666667, 5.0, 0.903226, 1.230769, -0.1875),
    (1, "B"): (1, 0.5, 1.5, 0.5, 2.0, 1.333333, 0.5),
    (3, "B"): (2, 0.0, 2.5, 0.333333, 4.0, 1.25, 0.75),
    (2, "C"): (1, 1.0, 2.0, 0.0, 0.0, 0.0, -1.0),
    (3, "C"): (2, 2.5, 0.0, 3.0, 0.857143, 0.5, -0.25),
    (5, "C"): (4, 1.75, 1.25, 1.0, 0.888889, 0.444444, -0.166667),
    (2, "D"): (1, 2.0, 1.0, 0.0, 0.0, 0.0, -2.0),
    (4, "D"): (3, 1.25, 0.25, 5.0, 0.615385, 0.0, -0.625),
    (6, "D"): (5, 1.25, 2.25, 0.0, 0.533333, 0.842105, -0.583333),
}

# Teams and match date, then the expected gameweek, home and away source game IDs, and reason for not scoring the fixture.
REQUEST_CASES = [
    ("A", "C", "2024-08-17", (1, None, None, "no_home_history")),
    ("C", "A", "2024-08-20", (1, 2, None, "no_away_history")),
    ("A", "C", "2024-09-14", (3, 1, 3, None)),
    ("A", "C", "2024-09-15", (4, 5, 5, None)),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    metrics = ("home_goals", "away_goals", "home_xg", "away_xg")
    stored_matches = [
        made_up.make_match(*row[:4], **dict(zip(metrics, row[4:]))) for row in MATCHES
    ]
    fixtures = [
        dict(
            fixture_id=i,
            league="L",
            home_team=home,
            away_team=away,
            match_date=datetime.fromisoformat(day),
        )
        for i, (home, away, day, _) in enumerate(REQUEST_CASES)
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("worked"),
        stored_matches=stored_matches,
        fixtures=fixtures,
    )


@pytest.fixture(scope="module")
def matches(spark, data_dir):
    return STORED_MATCHES.read(spark, data_dir)


def test_features_match_hand_calculated_values(matches):
    rows = collect_tuples(modeling_table(matches).select("game_id", "team", *FEATURES))
    assert {row[:2]: row[2:] for row in rows} == {
        key: pytest.approx(row, abs=1e-6) for key, row in EXPECTED_FEATURES.items()
    }


def test_mirror_pairing_swaps_opponents_across_simultaneous_matches(matches):
    mirrored_df = (
        modeling_table(matches, pairing="mirror")
        .filter("game_id <= 3")
        .orderBy("game_id", "team")
    )
    assert [row.team + row.opponent for row in mirrored_df.collect()] == [
        "AD",
        "BC",
        "CB",
        "DA",
        "BC",
        "CB",
    ]


def test_unknown_pairing_raises_value_error(matches):
    with pytest.raises(ValueError, match="pairing"):
        modeling_table(matches, pairing="nearest")


def test_model_inputs_use_only_earlier_matches(spark, data_dir, matches):
    inputs = build_model_inputs(
        FIXTURES.read(spark, data_dir), modeling_table(matches)
    ).orderBy("fixture_id")
    assert collect_tuples(
        inputs.select("gameweek", "home_game_id", "away_game_id", "reason")
    ) == [row[3] for row in REQUEST_CASES]


def test_expected_points(spark, data_dir):
    table = {
        (row.season, row.team): row
        for row in QUERIES["expected_points_table"](spark, data_dir).collect()
    }
    totals = {team: tuple(table["2024/2025", team])[3:7] for team in "ABCD"}
    assert totals == {
        "A": (3, 4, 4.25, 2.75),
        "B": (2, 0, 0.5, 4),
        "C": (3, 5, 4.5, 4.5),
        "D": (2, 4, 3.25, 1.25),
    }
    # With zero xG at home against C, B could at best draw, and only if C did not score.
    win, draw, _ = brute_force.outcome_probabilities(0.5, 1.5)
    assert table["2024/2025", "B"].expected_points == pytest.approx(
        3 * win + draw + math.exp(-2.5)
    )


def test_current_form_uses_latest_row_per_team(spark, data_dir):
    form = QUERIES["current_form_table"](spark, data_dir).orderBy("form_rank")
    assert collect_tuples(form.select("team", "n_matches")) == [
        ("B", 2),
        ("C", 3),
        ("A", 4),
        ("D", 3),
    ]
    assert [row.xg_overperformance for row in form.collect()] == pytest.approx(
        [0.75, -1 / 6, -0.1875, -7 / 12]
    )


def test_opponent_strength(spark, data_dir):
    rows = (
        QUERIES["opponent_strength"](spark, data_dir)
        .filter("team = 'A'")
        .orderBy("date")
        .collect()
    )
    ratios = [0.5 / 1.5, 5, 1 / 2.5, 0.5 / 3.5]
    assert [row.opponent_relative_xg for row in rows] == pytest.approx(ratios)
    assert rows[-1].opponent_relative_xg_rolling_5 == pytest.approx(sum(ratios) / 4)


def test_backtest_and_calibration_use_only_matches_with_home_form(spark, data_dir):
    drawn_match_probs, won_match_probs = (
        brute_force.outcome_probabilities(rate, 0.8 * rate) for rate in (1.5, 2.0)
    )
    scores = (
        QUERIES["backtest_form_odds"](spark, data_dir)
        .orderBy("season")
        .drop("league", "season")
    )
    assert collect_tuples(scores) == [
        pytest.approx(
            (1, drawn_match_probs[0], 0, math.dist(drawn_match_probs, (0, 1, 0)) ** 2)
        ),
        pytest.approx(
            (1, won_match_probs[0], 1, math.dist(won_match_probs, (1, 0, 0)) ** 2)
        ),
    ]
    calibration_bins = {
        row[:3]: row[3:]
        for row in collect_tuples(QUERIES["odds_calibration"](spark, data_dir))
    }
    assert calibration_bins == {
        ("win", 4, 2): pytest.approx(
            ((drawn_match_probs[0] + won_match_probs[0]) / 2, 0.5)
        ),
        ("draw", 2, 2): pytest.approx(
            ((drawn_match_probs[1] + won_match_probs[1]) / 2, 0.5)
        ),
        ("lose", 3, 2): pytest.approx(
            ((drawn_match_probs[2] + won_match_probs[2]) / 2, 0)
        ),
    }


def test_feed_audits_detect_missing_matches_and_stale_values(spark, tmp_path):
    stored_match = made_up.make_match(1, "2023-09-01")
    feed = [
        made_up.make_delivery(1, "2023-09-02", stored_match | {"home_goals": 9}),
        made_up.make_delivery(2, "2023-09-09", stored_match | {"away_xg": None}),
        made_up.make_delivery(
            3, "2023-09-09", made_up.make_match(2, "2023-09-08", home="Typo")
        ),
        made_up.make_delivery(
            4, "2023-09-16", made_up.make_match(2, "2023-09-08", league="Other")
        ),
        made_up.make_delivery(5, "2024-09-09", made_up.make_match(3, "2024-09-08")),
    ]
    input_dir = made_up.write_tables(
        tmp_path, stored_matches=[stored_match], match_feed=[*feed, feed[2]]
    )
    missing_df = QUERIES["missed_matches"](spark, input_dir).select(
        "game_id", "home_team", "n_deliveries", "league_is_stored"
    )
    stale_df = QUERIES["stale_stored_values"](spark, input_dir).select(
        "game_id", "column_name", "stored_value", "feed_value"
    )
    assert (collect_tuples(missing_df), collect_tuples(stale_df)) == (
        [(2, "A", 2, False)],
        [(1, "away_xg", 1, None)],
    )


# Query name, row filter, selected columns, and hand-calculated expected rows.
EXPECTED_VALUE_CASES = [
    ("team_rolling_xg", "game_id = 6 AND is_home", ["team_rolling_xg_4"], [(1.9375,)]),
    (
        "interaction_features",
        "game_id = 6",
        ["home_away_xg_interaction", "xg_dominance"],
        [(3.125, 1.25)],
    ),
    (
        "log_features",
        "game_id = 2 AND is_home",
        ["target_xg_log", "xg_overperformance_log"],
        [(math.log(2), None)],
    ),
    (
        "dataset_overview",
        "true",
        ["n_rows", "n_columns", "n_teams", "min_games", "max_games"],
        [(12, 67, 4, 2, 4)],
    ),
    (
        "venue_columns",
        "game_id = 6 AND window_size = 4",
        ["is_home", "home_rolling_xg", "away_rolling_xg", "away_rolling_xg_conceded"],
        [(False, None, 1.25, 2.25), (True, 2.5, None, None)],
    ),
    (
        "season_coverage",
        "true",
        ["season", "n_matches", "n_teams", "n_weeks", "is_current"],
        [("2024/2025", 5, 4, 4, True), ("2025/2026", 1, 2, 1, False)],
    ),
    (
        "recent_matches",
        "fixture_id = 3",
        ["is_home", "recency", "game_id", "xg_conceded"],
        [(False, 1, 5, 2.5), (False, 2, 3, 0.0), (True, 1, 5, 1.0), (True, 2, 1, 0.5)],
    ),
    (
        "goal_distribution",
        "fixture_id = 3 AND goals = 1",
        ["home_probability", "away_probability"],
        [(2 * math.exp(-2), 1.6 * math.exp(-1.6))],
    ),
    (
        "scoreline_grid",
        "fixture_id = 3 AND home_goals = 2 AND away_goals = 1",
        ["outcome", "probability"],
        [("win", 3.2 * math.exp(-3.6))],
    ),
]


@pytest.mark.parametrize(
    "name, condition, columns, expected",
    EXPECTED_VALUE_CASES,
    ids=[case[0] for case in EXPECTED_VALUE_CASES],
)
def test_query_matches_hand_calculated_values(
    spark, data_dir, name, condition, columns, expected
):
    actual = sorted(
        collect_tuples(QUERIES[name](spark, data_dir).filter(condition).select(columns))
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_queries_with_invalid_match_and_duplicate_deliveries(spark, tmp_path):
    invalid_match = made_up.make_match(
        1, "2024-09-01", home_xg=5.5, away_xg=5.0, home_ppda=None
    )
    new_delivery = made_up.make_delivery(
        2, "2024-09-09", made_up.make_match(2, "2024-09-08", attendance=900)
    )
    feed = [
        made_up.make_delivery(1, "2024-09-09", invalid_match | {"home_shots": 9}),
        new_delivery,
        new_delivery,
    ]
    data_dir = made_up.write_tables(
        tmp_path, stored_matches=[invalid_match], match_feed=feed
    )

    def run_query(name, *columns):
        return sorted(collect_tuples(QUERIES[name](spark, data_dir).select(*columns)))

    assert run_query("rolling_range_check", "window_size", "team", "rolling_xg") == [
        (n, "A", 5.5) for n in range(4, 9)
    ]
    # Each team's row has five null form columns, and the ratio is null in both rows.
    missing_report = run_query(
        "missing_report", "n_missing", "percent_missing", "total_missing"
    )
    assert missing_report == [(1, 50, 12)] * 10 + [(2, 100, 12)]
    assert run_query("append_matches", "game_id", "attendance") == [
        (1, None),
        (2, 900),
        (2, 900),
    ]
    dropped_columns = [
        name
        for name, is_kept in run_query("drop_sparse_columns", "column_name", "kept")
        if not is_kept
    ]
    assert dropped_columns == ["away_shots", "home_possession", "home_shots"]
