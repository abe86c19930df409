"""The store evolves its schema without rewriting files and detects new matches without shuffling existing ones."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchform.ingest.versions import get_snapshot_as_of, build_version_history
from matchform.jobs.loading import backfill_by_year
from matchform.operators import bloom
from matchform.sources.landed import MATCH_FEED
from matchform.sources.scratch import materialize
from matchform.sources.table import Table
from tests import made_up
from tests.helpers import count_shuffled_rows, collect_tuples
from tests.made_up import make_delivery, make_match


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_columns_are_added_and_widened_by_name(spark, tmp_path):
    table = Table(spark, str(tmp_path), evolving=True)
    table.append(spark.sql("SELECT 1 AS id, 'a' AS name"))
    files_before = snapshot_files(tmp_path)
    table.append(spark.sql(f"SELECT 0.5D AS `new.one`, {2**40}L AS ID"))
    table.append(spark.sql("SELECT 3 AS id"))
    table.append(spark.sql("SELECT 4 AS id, 1 AS never").limit(0))
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("new.one", "double"),
    ]
    assert sorted(collect_tuples(table.read())) == [
        (1, "a", None),
        (3, None, None),
        (2**40, None, 0.5),
    ]
    assert files_before.items() <= snapshot_files(tmp_path).items()
    for incompatible_expr in ("'1' AS id", "1D AS id", "1 AS name"):
        with pytest.raises(ValueError, match="does not match"):
            table.append(spark.sql(f"SELECT {incompatible_expr}"))


def test_undeclared_column_is_added_to_store(spark, workspace, tmp_path):
    folder = Path(MATCH_FEED.path(tmp_path))
    deliveries = [
        make_delivery(1, "2021-09-09", make_match(1, "2021-09-01", attendance=100)),
        make_delivery(
            2,
            "2022-01-01",
            make_match(1, "2021-09-01", remarks="only on a stored match"),
        ),
        make_delivery(3, "2024-09-09", make_match(3, "2024-09-01")),
    ]
    made_up.write_rows(folder / "known.parquet", MATCH_FEED, deliveries)
    new_deliveries = [
        make_delivery(4, "2023-09-09", make_match(2, "2023-09-01")),
        make_delivery(5, "2023-09-09", make_match(None, "2023-09-01")),
    ]
    made_up.write_rows(folder / "wider.parquet", MATCH_FEED, new_deliveries)
    evolved_table = pq.read_table(folder / "wider.parquet").append_column(
        "Referee name", pa.array(["Made Up"] * 2)
    )
    pq.write_table(evolved_table, folder / "wider.parquet")
    feed_df = MATCH_FEED.read_as_landed(spark, str(tmp_path))
    store = workspace.store

    extra_columns_by_year = backfill_by_year(workspace, feed_df)

    extra_columns = ["attendance", "Referee name"]
    assert extra_columns_by_year == {
        2021: extra_columns[:1],
        2022: extra_columns[:1],
        2023: extra_columns,
        2024: extra_columns,
    }
    expected = [(1, 100, None), (2, None, "Made Up"), (3, None, None)]
    assert (
        sorted(collect_tuples(store.table.read().select("game_id", *extra_columns)))
        == expected
    )
    assert collect_tuples(
        store.rejected.read().select("delivery_id", "Referee name")
    ) == [(5, "Made Up")]
    files_before = snapshot_files(workspace.folder)
    backfill_by_year(workspace, feed_df)
    assert snapshot_files(workspace.folder) == files_before

    store.upsert(
        feed_df.filter("game_id = 2").withColumn("home_goals", feed_df.home_goals + 1),
        date(2025, 3, 15),
    )
    assert collect_tuples(
        store.table.read()
        .filter("origin = 'updated'")
        .select("home_goals", extra_columns[1])
    ) == [(2, "Made Up")]


@pytest.mark.parametrize(
    "max_words, most_shuffled", [(bloom.MAX_WORDS, 4_000), (4, 202_000)]
)
def test_stored_ids_are_filtered_before_the_shuffle(
    spark, no_broadcast, monkeypatch, max_words, most_shuffled
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    stored_df = materialize(spark.range(-200_000, 200_000, 2).toDF("game_id"))
    incoming_ids = range(-200_001, 200_000, 401)
    new_df = bloom.bloom_anti_join(
        spark.range(incoming_ids.start, incoming_ids.stop, incoming_ids.step).toDF(
            "game_id"
        ),
        stored_df,
        "game_id",
    )
    assert sorted(row.game_id for row in new_df.collect()) == list(incoming_ids[::2])
    assert len(incoming_ids) < count_shuffled_rows(new_df) < most_shuffled


def test_reverting_to_earlier_values_creates_new_version(spark, tmp_path):
    original = make_match(1, "2024-09-01", home_xg=None)
    corrected = make_match(1, "2024-09-02", home_xg=2.0)
    deliveries = [
        make_delivery(1, "2024-09-03", original),
        make_delivery(2, "2024-09-04", corrected),
        make_delivery(3, "2024-09-04", original | {"home_xg": float("nan")}),
        make_delivery(4, "2024-09-05", corrected),
        make_delivery(5, "2024-09-06", corrected | {"league": None}),
        make_delivery(6, "2024-09-07", original),
    ]
    history_df = build_version_history(
        MATCH_FEED.read(spark, made_up.write_tables(tmp_path, match_feed=deliveries))
    )
    actual_df = history_df.selectExpr(
        "version", "day(valid_from)", "day(valid_to)", "n_polls", "n_changed"
    )
    assert sorted(collect_tuples(actual_df)) == [
        (1, 3, 5, 2, 0),
        (2, 5, 7, 1, 2),
        (3, 7, None, 1, 2),
    ]
    snapshots = [
        collect_tuples(
            get_snapshot_as_of(history_df, datetime(2024, 9, day)).select("home_xg")
        )
        for day in (2, 5, 7)
    ]
    assert snapshots == [[], [(2.0,)], [(None,)]]
