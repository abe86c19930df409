"""Tests for schema evolution in the ingest stream when the provider starts sending undeclared columns."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from matchform.cli import main
from matchform.functions import sql
from matchform.sources.landed import MATCH_FEED
from matchform.streaming.ingest import ContinuousIngest
from tests.helpers import collect_tuples
from tests.made_up import make_delivery, make_match
from tests.test_streaming import fail_before_commit


def make_polled_delivery(delivery_id, fetched_at="2024-09-09", **overrides):
    return make_delivery(
        delivery_id, fetched_at, make_match(delivery_id, "2024-09-01") | overrides
    )


def write_feed_file_atomically(data_dir, name, deliveries, extra_columns=None):
    """Write a feed file and rename it into place so a running stream never reads a partial file."""
    table = pa.Table.from_pylist(deliveries, to_arrow_schema(MATCH_FEED.schema))
    for column, values in (extra_columns or {}).items():
        table = table.append_column(column, pa.array(values))
    feed_dir = Path(MATCH_FEED.path(data_dir))
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(table, feed_dir / "_landing")
    (feed_dir / "_landing").rename(feed_dir / f"{name}.parquet")


def read_stored_extras(workspace):
    column_names = workspace.store.extra_columns()
    return column_names, sorted(
        collect_tuples(
            workspace.store.table.read().select(
                "game_id", *map(sql.quoted, column_names)
            )
        )
    )


def test_running_stream_adds_new_column_without_rewriting_files(
    spark, workspace, tmp_path
):
    write_feed_file_atomically(
        tmp_path, "first", [make_polled_delivery(1, attendance=100)]
    )
    query = ContinuousIngest(workspace, widen=True).start(
        MATCH_FEED.stream(spark, str(tmp_path)), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        original_files = {
            path: path.read_bytes()
            for path in Path(workspace.store.table.path).rglob("*.parquet")
        }
        new_deliveries = [
            make_polled_delivery(9, "2024-09-16", game_id=1),
            make_polled_delivery(2),
            make_polled_delivery(2),
            make_polled_delivery(3),
            make_polled_delivery(4, league=None),
        ]
        extra_columns = {
            "wind m.s": [1.0, 2.5, 2.5, float("nan"), 4.0],
            "unused": pa.nulls(5, pa.int32()),
        }
        write_feed_file_atomically(tmp_path, "poll 2+", new_deliveries, extra_columns)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_stored_extras(workspace) == (
        ["attendance", "wind m.s"],
        [(1, 100, None), (2, None, 2.5), (3, None, None)],
    )
    assert collect_tuples(
        workspace.store.rejected.read().select("delivery_id", "`wind m.s`")
    ) == [(4, 4.0)]
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )


def test_added_columns_are_populated_after_crash_and_out_of_order_polls(
    spark, workspace, tmp_path
):
    def run_ingest(*options):
        main(
            [
                "stream",
                "ingest",
                *options,
                "--data",
                str(tmp_path),
                "--output",
                workspace.folder,
            ],
            spark,
        )

    write_feed_file_atomically(
        tmp_path,
        "first",
        [make_polled_delivery(1), make_polled_delivery(2)],
        {"Round": ["late", "first"]},
    )
    with fail_before_commit(ContinuousIngest), pytest.raises(StreamingQueryException):
        run_ingest("--widen")
    write_feed_file_atomically(
        tmp_path,
        "next",
        [make_polled_delivery(8, "2024-09-02", game_id=1), make_polled_delivery(3)],
        {"round": ["early", "new"], "fog": [1, 2]},
    )
    run_ingest()
    assert read_stored_extras(workspace) == (
        ["Round"],
        [(1, "early"), (2, "first"), (3, "new")],
    )
