"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from matchform.plans import features, ingest, reports
from matchform.plans.catalog import QUERIES
from tests.helpers import get_physical_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.mark.parametrize(
    "name",
    ["modeling_table", "lagged_features", "outcome_probabilities", "recent_matches"],
)
def test_plan_has_one_shuffle_and_no_joins_or_python_udfs(spark, small_dir, name):
    result_df = QUERIES[name](spark, small_dir)
    assert count_shuffles(result_df) == 1
    assert not re.search(
        "Join|Python|Arrow|SinglePartition", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "name",
    ["build_features_mirror", "asof_team_state", "scoreline_grid", "games_per_team"],
)
def test_hot_keys_do_not_cause_cross_join_or_single_partition(
    spark, crowded_dir, small_tasks, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(QUERIES[name](spark, crowded_dir)),
    )


def test_scan_prunes_unused_metric_columns(spark, small_dir):
    scan = re.search(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(features.team_rolling_xg(spark, small_dir)),
    ).group(1)
    assert re.findall(r"(\w+)#", scan) == [
        "game_id",
        "league",
        "date",
        "home_team",
        "away_team",
        "home_xg",
        "away_xg",
    ]


def test_season_filter_is_pushed_down_to_feed_scan(spark, small_dir, capsys):
    ingest.new_matches(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(date,2024-08-01" in plan and "remarks" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir):
    result_df = reports.team_history_sample(spark, small_dir)
    assert count_shuffles(result_df) == 1 and re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "name, most",
    [("modeling_table", 3), ("outcome_probabilities", 3), ("asof_team_state", 4)],
)
def test_hot_key_slicing_stays_within_shuffle_limit(
    spark, crowded_dir, small_tasks, name, most
):
    assert count_shuffles(QUERIES[name](spark, crowded_dir)) <= most


def test_features_are_joined_to_fixtures_without_wide_pivot(
    spark, crowded_dir, small_tasks, either_join
):
    plan = get_physical_plan(QUERIES["fixture_features"](spark, crowded_dir))
    assert not re.search("SortAggregate|Window|Cartesian", plan)
