"""Test that table writes are atomic and match store loads are idempotent."""

import csv
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from matchform.features.modeling import modeling_table
from matchform.sources import scratch
from matchform.sources.landed import MATCH_FEED
from matchform.sources.table import Table, VersionLog
from tests import made_up
from tests.helpers import collect_tuples
from tests.made_up import make_delivery, make_match

TODAY = date(2025, 3, 15)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    rows = [
        make_delivery(1, "2023-01-01", make_match(1, "2014-07-31 23:59:59")),
        make_delivery(2, "2023-01-01", make_match(2, "2014-08-01")),
        make_delivery(3, "2024-08-02", make_match(3, "2024-07-31 23:59:59")),
        make_delivery(4, "2024-08-02", make_match(4, "2024-08-01")),
        make_delivery(
            6, "2024-08-09", make_match(4, "2024-08-01", home_xg=None, home_goals=3)
        ),
        make_delivery(5, "2024-08-09", make_match(4, "2024-08-01", home_goals=2)),
        make_delivery(7, "2024-08-16", make_match(4, "2024-08-01", league=None)),
    ]
    return MATCH_FEED.read(
        spark, made_up.write_tables(tmp_path_factory.mktemp("feed"), match_feed=rows)
    )


def patch_publish_to_fail():
    return mock.patch.object(VersionLog, "publish", side_effect=OSError)


def list_table_files(table):
    return sorted(Path(table.path).rglob("*"))


def get_home_goals_by_game(store):
    return dict(collect_tuples(store.matches().select("game_id", "home_goals")))


def test_uncommitted_backfill_does_not_create_table(workspace, feed):
    store = workspace.store
    with patch_publish_to_fail(), pytest.raises(OSError):
        store.ingest(feed, TODAY)
    assert list_table_files(store.table) and not store.table.exists()
    store.ingest(feed, TODAY)
    assert get_home_goals_by_game(store) == {2: 1, 3: 1}
    assert [Path(folder).name for folder in store.table.folders()] == [
        "season_start=2014",
        "season_start=2023",
    ]
    assert collect_tuples(
        store.rejected.read().select("delivery_id", "missing_fields")
    ) == [(7, "league")]
    store.backfill(feed, TODAY)
    assert store.matches().count() == 2


def test_update_creates_table_and_rerun_writes_nothing(workspace, feed):
    store = workspace.store
    store.update(feed, TODAY)
    assert collect_tuples(
        store.table.read().select("game_id", "delivery_id", "home_xg")
    ) == [(4, 6, None)]
    files_before = sorted(Path(workspace.folder).rglob("*"))
    store.update(feed, TODAY)
    assert sorted(Path(workspace.folder).rglob("*")) == files_before


def test_rejected_deliveries_are_deduplicated_and_retained(workspace, feed):
    later_rejected_df = feed.filter("delivery_id = 7").withColumn(
        "delivery_id", F.col("delivery_id") + 1
    )
    for batch_df in (
        feed.union(feed),
        later_rejected_df,
        feed.filter("delivery_id = 6"),
    ):
        workspace.store.update(batch_df, TODAY)
    assert sorted(
        collect_tuples(workspace.store.rejected.read().select("delivery_id"))
    ) == [(7,), (8,)]


def test_csv_readers_see_only_latest_successful_export(spark, workspace):
    export = workspace.export("numbers")
    export.replace(spark.range(10))
    unrelated_file = Path(export.path).with_name("notes.txt")
    unrelated_file.write_text("kept")
    with pytest.raises(Exception, match="stopped"):
        export.replace(
            spark.range(3).selectExpr("if(id = 2, raise_error('stopped'), id) AS id")
        )
    assert spark.read.csv(export.path, header=True).count() == 10
    export.replace(spark.range(5))
    rows = [
        row
        for file in Path(export.path).rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert (
        sorted(row["id"] for row in rows) == list("01234")
        and unrelated_file.read_text() == "kept"
    )
    assert (
        len(export.earlier_folders()) == 2
        and not workspace.export("number").earlier_folders()
    )


def test_empty_backfill_creates_table(workspace, feed):
    workspace.store.ingest(feed, date(2020, 1, 1))
    workspace.store.ingest(feed, TODAY)
    assert get_home_goals_by_game(workspace.store) == {4: 3}


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(workspace, feed):
    store = workspace.store
    store.import_matches(feed.filter("delivery_id IN (2, 4)"))
    unchanged_dir, superseded_dir = store.table.folders()
    with patch_publish_to_fail(), pytest.raises(OSError):
        store.upsert(feed, TODAY)
    assert get_home_goals_by_game(store) == {2: 1, 4: 1}
    store.upsert(feed, TODAY)
    assert get_home_goals_by_game(store) == {2: 1, 3: 1, 4: 3}
    assert (
        unchanged_dir in store.table.folders()
        and superseded_dir not in store.table.folders()
    )
    assert (
        superseded_dir in store.table.unused_folders()
        and unchanged_dir not in store.table.unused_folders()
    )
    files_before = list_table_files(store.table)
    store.upsert(feed, TODAY)
    assert list_table_files(store.table) == files_before


def test_replayed_batch_is_appended_once(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert [
        table.append(spark.range(3), batch_name)
        for batch_name in ("first", "first", "second")
    ] == [3, 0, 3]
    assert table.read().count() == 6


def test_replace_does_not_affect_unrelated_files_or_active_readers(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(spark.range(3))
    assert table.replace(snapshot_df.filter("id > 0")).count() == 2
    assert snapshot_df.count() == 3 and (tmp_path / "notes.txt").read_text() == "kept"


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="does not match"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_publish_detects_concurrent_write_conflict(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    base_version = version_log.current()
    version_log.publish(base_version, writer="first")
    with pytest.raises(FileExistsError):
        version_log.publish(base_version, writer="second")
    assert version_log.current()["writer"] == "first"


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    with scratch.scratch_scope():
        folder = Path(scratch.create_scratch_folder(spark))
        assert folder.is_dir() and folder.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not folder.exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
