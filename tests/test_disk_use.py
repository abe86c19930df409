"""Long-running jobs clean up their scratch tables and shuffle files as they run."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from matchform.models.trees import TreeSettings
from matchform.plans.catalog import QUERIES
from matchform.sources import scratch

FEW_STAGES = TreeSettings(n_stages=2)


@pytest.fixture
def tables_with(tmp_path, monkeypatch):
    """Return a function that counts the test's remaining scratch tables containing a given column."""

    def count_tables(column):
        return len(
            {
                file.parent
                for file in tmp_path.rglob("part-*.parquet")
                if column in pq.read_schema(file).names
            }
        )

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    return count_tables


def test_prediction_cleans_up_team_row_tables(spark, small_dir, tables_with):
    assert QUERIES["predict_fixtures"](spark, small_dir, FEW_STAGES).count() > 0
    assert tables_with("target_xg") == 0


def test_streaming_prediction_retains_only_published_history(
    spark, small_dir, tables_with
):
    assert QUERIES["stream_predict_fixtures"](spark, small_dir, FEW_STAGES).count() > 0
    assert tables_with("target_xg") == 2


def test_rescoring_cleans_up_materialized_csv(spark, small_dir, tables_with):
    assert (
        QUERIES["rescore_from_modeling_csv"](spark, small_dir, FEW_STAGES).count() > 0
    )
    assert tables_with("target_xg") == 0


def test_corrections_clean_up_intermediate_tables(spark, small_dir, tables_with):
    assert (
        QUERIES["propagate_corrections"](spark, small_dir)
        .filter("merge_action = 'updated'")
        .count()
        > 0
    )
    assert (tables_with("is_open"), tables_with("merge_action")) == (0, 1)
