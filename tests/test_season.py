"""Test that simulated probabilities approximate those from enumerating every outcome of a synthetic season."""

from datetime import datetime
from itertools import product
from math import prod

import pytest

from matchform.plans.predictions import simulate_season
from matchform.settings import GROUP_CELLS
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, session_settings
from tests.made_up import make_match

STORED_MATCHES = [
    make_match(1, "2024-09-01", "A", "B", home_goals=2, home_xg=2.0),
    make_match(2, "2024-09-08", "B", "C", home_xg=0.5),
    make_match(3, "2024-09-15", "C", "D", away_goals=3, home_xg=1.5),
    make_match(4, "2024-09-22", "A", "E", home_goals=None, home_xg=3.0),
    make_match(5, "2024-09-01", "A", "B", league="Finished"),
]
POINTS = {"A": 3, "B": 1, "C": 1, "D": 3}
HOME_RATES = {"A": 2.5, "B": 0.5, "C": 1.5}
REMAINING_FIXTURES = ["AC", "AD", "BA", "BD", "CA"]

# In order: already played, duplicate request, no home form, same team on both sides, opponent with no results.
IGNORED_FIXTURES = ["AB", "AC", "DA", "BB", "AE"]


def test_probabilities_match_enumeration_regardless_of_sharding(spark, tmp_path):
    fixtures = [
        dict(
            fixture_id=n,
            league="L",
            home_team=home,
            away_team=away,
            match_date=datetime(2025, 4, 1),
        )
        for n, (home, away) in enumerate(REMAINING_FIXTURES + IGNORED_FIXTURES)
    ]
    data_dir = made_up.write_tables(
        tmp_path, stored_matches=STORED_MATCHES, fixtures=fixtures
    )
    outcome_probs = [
        brute_force.outcome_probabilities(HOME_RATES[home], 0.8 * HOME_RATES[home])
        for home, _ in REMAINING_FIXTURES
    ]
    expected = {team: [0, 0, 0] for team in POINTS}
    for outcomes in product(range(3), repeat=len(REMAINING_FIXTURES)):
        scenario_prob = prod(
            p[outcome] / sum(p) for p, outcome in zip(outcome_probs, outcomes)
        )
        final_points = dict(POINTS)
        for (home, away), result in zip(REMAINING_FIXTURES, outcomes):
            final_points[home] += (3, 1, 0)[result]
            final_points[away] += (0, 1, 3)[result]
        for team, points in final_points.items():
            tie_share = scenario_prob / list(final_points.values()).count(points)
            increments = (
                scenario_prob * points,
                tie_share * (points == max(final_points.values())),
                tie_share * (points == min(final_points.values())),
            )
            expected[team] = [
                total + increment
                for total, increment in zip(expected[team], increments)
            ]

    result = simulate_season(spark, data_dir).toArrow()

    rows = {
        (league, team): metrics
        for league, team, *metrics in map(dict.values, result.to_pylist())
    }
    assert len(rows) == 6 and rows["Finished", "A"] == [1, 0, 1, 0.5, 0.5]
    for team, (points, *probabilities) in expected.items():
        assert rows["L", team][:3] == pytest.approx(
            [POINTS[team], "".join(REMAINING_FIXTURES).count(team), points]
        )
        assert rows["L", team][3:] == pytest.approx(probabilities, abs=0.02)
    with session_settings(spark, {GROUP_CELLS.key: 1}):
        assert_same_rows(simulate_season(spark, data_dir), result)


def test_probabilities_sum_to_one_per_league(spark, crowded_dir, small_tasks):
    leagues = (
        simulate_season(spark, crowded_dir, n_runs=200).toPandas().groupby("league")
    )
    assert len(leagues) > 1
    assert leagues[
        ["title_probability", "last_probability"]
    ].sum().to_numpy() == pytest.approx(1)


def test_season_without_matches_returns_empty_result(spark, empty_dir):
    assert simulate_season(spark, empty_dir).isEmpty()
