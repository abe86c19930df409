"""Tests for reports with no SQL equivalent: approximations meet error bounds and ratings match a reference loop."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from matchform.operators.quantiles import approximate_quantiles
from matchform.operators.summaries import PARTITIONS_PER_MERGE_BUCKET
from matchform.plans import reports
from matchform.reports.completeness import summarize_feed
from matchform.reports.ratings import compute_team_ratings
from matchform.settings import GROUP_CELLS
from matchform.sources.landed import STORED_MATCHES
from tests import brute_force, made_up
from tests.helpers import run_sql, session_settings, collect_tuples

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@pytest.fixture(scope="module")
def modeling(crowded_dir):
    return brute_force.load_table_with_splits(crowded_dir)


def assert_rank_is_close(values, estimate, probability):
    values, tolerance = values.dropna(), 1e-12
    assert (values < estimate - tolerance).sum() <= (probability + 0.001) * len(
        values
    ) + 1
    assert (values <= estimate + tolerance).sum() >= (probability - 0.001) * len(
        values
    ) - 1


def test_feed_overview_approximates_exact_counts(spark, crowded_dir):
    exact = run_sql(
        """SELECT league, count(*), min(date), max(date), count(DISTINCT game_id),
                  len(list_distinct(list(home_team) || list(away_team)))
           FROM match_feed GROUP BY league""",
        crowded_dir,
    )
    result = {
        row.league: row
        for row in reports.feed_overview_approx(spark, crowded_dir).collect()
    }
    assert len(result) == exact.num_rows and None in result
    for league, *expected in zip(*exact.to_pydict().values()):
        assert list(result[league][1:4]) == expected[:3]
        assert list(result[league][4:]) == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_feed_overview_handles_large_league_with_null_teams(spark):
    feed_df = spark.range(500_000).selectExpr(
        "'L' AS league", "id DIV 2 AS game_id", "current_date() AS date"
    )
    row = summarize_feed(
        feed_df.selectExpr(
            "*", "string(NULL) AS home_team", "string(NULL) AS away_team"
        )
    ).first()
    assert (row.approx_matches, row.approx_teams) == (
        pytest.approx(250_000, rel=0.05),
        0,
    )


@pytest.mark.parametrize("group_cells", [1, 1_000])
def test_ratings_exclude_season_with_zero_xg(spark, tmp_path, group_cells):
    stored_matches = [
        made_up.make_match(1, "2023-09-01", home_xg=0, away_xg=0),
        made_up.make_match(2, "2024-09-01"),
    ]
    matches_df = STORED_MATCHES.read(
        spark, made_up.write_tables(tmp_path, stored_matches=stored_matches)
    )
    with session_settings(spark, {GROUP_CELLS.key: group_cells}):
        ratings_df = compute_team_ratings(matches_df, iterations=1)
    assert sorted(collect_tuples(ratings_df)) == [
        ("L", "2024/2025", team, 1, 1.0, 1.0) for team in "AB"
    ]


def test_quantile_sketches_meet_error_bound_on_large_input(spark):
    values = np.random.default_rng(0).lognormal(size=300_000)
    pdf = pd.DataFrame(
        {
            "skewed": values,
            "rising": np.sort(values),
            "gappy": np.where(values > 0.5, values, np.nan),
        }
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    for row in approximate_quantiles(df, df.columns).collect():
        for name, probability in QUARTILES.items():
            assert_rank_is_close(pdf[row.column_name], row[name], probability)


def test_quantile_sketches_meet_error_bound_after_bucketed_merge(spark):
    values = np.sort(np.random.default_rng(0).lognormal(0, 2, 100_000))
    pdf = pd.DataFrame(
        {
            "rising": values,
            "gappy": np.where(values > 5, values, np.nan),
            "empty": np.nan,
        }
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3 * PARTITIONS_PER_MERGE_BUCKET}
    ):
        result = {
            row.column_name: row
            for row in approximate_quantiles(df, df.columns).collect()
        }
    assert result.pop("empty")[1:] == (0, len(pdf), None, None, None)
    for column, row in result.items():
        assert (row.n_values, row.n_missing) == (
            pdf[column].count(),
            pdf[column].isna().sum(),
        )
        for name, probability in QUARTILES.items():
            assert_rank_is_close(pdf[column], row[name], probability)
