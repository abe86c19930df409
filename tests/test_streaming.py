"""Test that streaming output is independent of batching, arrival order and restarts, and per-batch I/O stays small."""

import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchform.ingest.feed import rejected
from matchform.session import RECOMMENDED_SETTINGS
from matchform.settings import STATE_ROWS
from matchform.sources.landed import FIXTURES, MATCH_FEED, STORED_MATCHES
from matchform.sources.scratch import shared_folder
from matchform.sources.table import Table
from matchform.streaming.feed_quality import FeedQuality
from matchform.streaming.ingest import ContinuousIngest
from matchform.streaming.latest_few import Tally
from matchform.streaming.live_odds import LiveOdds
from matchform.streaming.match_versions import MatchVersions
from matchform.streaming.runner import Relay, start
from matchform.streaming.team_form import TeamForm
from matchform.streaming.weekly_totals import WeeklyTotals
from tests import made_up
from tests.helpers import (
    assert_same_rows,
    run_reference_query,
    session_settings,
    collect_tuples,
)
from tests.made_up import make_delivery, make_match

# Maps each job name to its class and source tables.
JOBS = {
    "stream_ingest": (ContinuousIngest, [MATCH_FEED]),
    "stream_match_versions": (MatchVersions, [MATCH_FEED]),
    "stream_team_form": (TeamForm, [MATCH_FEED]),
    "stream_gameweek_totals": (WeeklyTotals, [MATCH_FEED]),
    "stream_feed_quality": (FeedQuality, [MATCH_FEED]),
    "stream_live_odds": (LiveOdds, [MATCH_FEED, FIXTURES]),
}


def fail_before_commit(job_class):
    """Patch a job to fail after writing a micro-batch's state and output, but before committing the batch."""
    write_batch = job_class.write_batch

    def write_and_fail(*args):
        write_batch(*args)
        raise OSError

    return mock.patch.object(job_class, "write_batch", write_and_fail)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, crowded_dir, workspace, tmp_path, name
):
    job_class, tables = JOBS[name]
    if job_class is ContinuousIngest:
        workspace.store.import_matches(STORED_MATCHES.read(spark, crowded_dir))

    def write_input_batch(batch_index):
        for table in tables:
            rows = pq.read_table(table.path(crowded_dir)).to_pylist()
            made_up.write_rows(
                Path(table.path(tmp_path), f"{batch_index}.parquet"),
                table,
                rows[batch_index::3],
            )

    def run_job():
        streams = [
            table.stream(spark, str(tmp_path), files_per_batch=1) for table in tables
        ]
        # The hot-key team exceeds this state limit in the second batch.
        with session_settings(spark, {STATE_ROWS.key: 200}):
            job_class(workspace).start(*streams).awaitTermination()

    scratch_before = set(Path(shared_folder(spark)).iterdir())
    write_input_batch(0)
    run_job()
    write_input_batch(1)
    with fail_before_commit(job_class), pytest.raises(StreamingQueryException):
        run_job()
    write_input_batch(2)
    run_job()

    assert_same_rows(
        job_class(workspace).read(), run_reference_query(name, crowded_dir)
    )
    assert set(Path(shared_folder(spark)).iterdir()) == scratch_before
    if job_class is ContinuousIngest:
        assert_same_rows(
            workspace.store.rejected.read(),
            rejected(MATCH_FEED.read(spark, crowded_dir)).distinct(),
        )


def test_new_checkpoint_does_not_reuse_batch_names(spark, crowded_dir, tmp_path):
    batch_names = []
    for checkpoint in ("first", "second"):
        requests_df = FIXTURES.stream(spark, crowded_dir)
        start(
            requests_df,
            str(tmp_path / checkpoint),
            lambda _, name: batch_names.append(name),
        ).awaitTermination()
    assert len(set(batch_names)) == 2


@pytest.fixture
def poll(spark, tmp_path):
    """Return a helper that writes deliveries and requests to one new file each, then runs a job to completion."""
    file_ids = count()

    def write_inputs_and_run(job, deliveries, requests=()):
        tables = {MATCH_FEED.name: (MATCH_FEED, deliveries)}
        if isinstance(job, LiveOdds):
            tables[FIXTURES.name] = FIXTURES, list(requests)
        for table, rows in tables.values():
            made_up.write_rows(
                Path(table.path(tmp_path), f"{next(file_ids)}.parquet"), table, rows
            )
        query_handle = job.start(
            *(table.stream(spark, str(tmp_path)) for table, _ in tables.values())
        )
        query_handle.awaitTermination()
        return query_handle

    return write_inputs_and_run


def test_date_correction_removes_empty_gameweek(workspace, poll):
    job = WeeklyTotals(workspace)
    wrong_date = make_match(1, "2024-09-01")
    wrong_xg = make_match(2, "2024-09-08", home_xg=1e9 + 0.1)
    poll(
        job,
        [
            make_delivery(1, "2024-09-09", wrong_date),
            make_delivery(2, "2024-09-09", wrong_xg),
        ],
    )
    corrected = make_match(1, "2024-09-02", home_goals=5), make_match(2, "2024-09-08")
    poll(
        job,
        [make_delivery(3 + i, "2024-09-16", row) for i, row in enumerate(corrected)],
    )
    assert collect_tuples(
        job.read().select("gameweek", "n_matches", "total_goals", "mean_xg")
    ) == [(1, 2, 8, 1.0)]
    job.output.compact()
    assert len(job.output.table.folders()) == 1 and collect_tuples(
        job.read().select("n_matches")
    ) == [(2,)]


@pytest.mark.parametrize("period_days", [1, 1000])
def test_late_arriving_polls_split_and_merge_match_versions(
    workspace, poll, period_days
):
    job = MatchVersions(workspace, period_days)
    original = make_match(2**62 + 1, "2024-09-01")
    changed = make_match(2**62 + 1, "2024-09-01", home_goals=9, away_xg=None)
    poll_times = ["2024-09-02", "2024-09-09", "2024-09-16 00:00:00.5", "2024-09-23"]
    timestamps = list(map(datetime.fromisoformat, poll_times))

    def read_history():
        return sorted(
            collect_tuples(
                job.read().select(
                    "version", "valid_from", "valid_to", "n_polls", "n_changed"
                )
            )
        )

    poll(job, [make_delivery(i, poll_times[i], original) for i in (0, 1, 3)])
    poll(job, [make_delivery(4, poll_times[2], changed)])
    assert read_history() == [
        (1, timestamps[0], timestamps[2], 2, 0),
        (2, timestamps[2], timestamps[3], 1, 2),
        (3, timestamps[3], None, 1, 2),
    ]
    poll(job, [make_delivery(5, poll_times[2], original)])
    version_before_replay = job.output.table.version()
    poll(
        job,
        [
            make_delivery(4, poll_times[2], changed),
            make_delivery(0, poll_times[0], original),
        ],
    )
    assert job.output.table.version() == version_before_replay
    job.output.compact()
    assert read_history() == [(1, timestamps[0], None, 4, 0)] and collect_tuples(
        job.read().select("game_id")
    ) == [(2**62 + 1,)]


def test_earlier_delivery_retracts_misnamed_team(workspace, poll):
    job = TeamForm(workspace)
    poll(
        job,
        [
            make_delivery(
                1,
                "2024-09-09 00:00:00.000001",
                make_match(-1, "2024-09-01", home="Typo"),
            )
        ],
    )
    for _ in range(2):
        poll(job, [make_delivery(2, "2024-09-09", make_match(-1, "2024-09-01"))])
        assert sorted(collect_tuples(job.read().select("team", "n_matches"))) == [
            ("A", 1),
            ("B", 1),
        ]


def test_team_form_is_correct_when_retractions_exceed_state_capacity(
    workspace, poll, tmp_path
):
    job = TeamForm(workspace)
    matches = [
        make_match(n, datetime(2024, 1, 1) + timedelta(days=n), home_xg=n)
        for n in range(60)
    ]
    poll(
        job, [make_delivery(100 + row["game_id"], "2024-09-09", row) for row in matches]
    )
    poll(
        job,
        [
            make_delivery(row["game_id"], "2024-09-02", row | {"home_team": "C"})
            for row in matches[20:]
        ],
    )
    assert_same_rows(job.read(), run_reference_query("stream_team_form", str(tmp_path)))


def test_tally_merge_is_correct_for_any_order_and_batch_size():
    rng = random.Random(0)
    added = [f"{n:03d}" for n in range(200)]
    retracted = rng.sample(added, 60)
    changes = [(entry, 1) for entry in added] + [(entry, -1) for entry in retracted]
    remaining = sorted(set(added).difference(retracted), reverse=True)
    for batch_size in (1, 7, 100):
        rng.shuffle(changes)
        tallies = [(sign, "", [entry], [sign]) for entry, sign in changes]
        total = Tally.total(
            (
                Tally.total(tallies[i : i + batch_size], 20)
                for i in range(0, len(tallies), batch_size)
            ),
            20,
        )
        assert (
            total.n_entries == 140
            and total.entries
            == [entry for entry in remaining if entry > total.floor]
            != []
        )


def count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


@pytest.mark.parametrize("job", [ContinuousIngest, TeamForm, WeeklyTotals, LiveOdds])
def test_micro_batch_reads_state_only_for_its_own_keys(spark, workspace, poll, job):
    def build_match(n):
        return make_match(
            1000 * n,
            f"2024-09-{10 + n % 21}",
            f"H{n % 7}",
            f"A{n % 5}",
            league=f"L{n % 150}",
        )

    def build_request(n):
        return build_match(n) | {
            "fixture_id": n,
            "match_date": datetime(2024, 11, 1),
            "requested_at": datetime(2024, 10, 9),
        }

    def list_parquet_files():
        return set(Path(workspace.folder).rglob("*.parquet"))

    with session_settings(spark, RECOMMENDED_SETTINGS):
        poll(
            job(workspace),
            [make_delivery(n, "2024-10-01", build_match(n)) for n in range(6000)],
            map(build_request, range(6000)),
        )
        files_before = list_parquet_files()
        # This poll contains 999 previously delivered matches and one new match.
        with mock.patch.object(
            Table, "_load", autospec=True, side_effect=Table._load
        ) as load_spy:
            query_handle = poll(
                job(workspace),
                [
                    make_delivery(-n, "2024-10-08", build_match(n))
                    for n in range(5001, 6001)
                ],
            )

    queries = query_handle if isinstance(query_handle, Relay) else [query_handle]
    state_stores = [
        store for query in queries for store in query.lastProgress.stateOperators
    ]
    match_state, *team_or_week_states = sorted(
        state_stores, key=lambda store: -store.numRowsTotal
    )
    # The state store does an extra lookup on each write to maintain its key count.
    assert (
        match_state.numRowsTotal == 6001
        and 1000 <= match_state.customMetrics["rocksdbGetCount"] <= 2000
    )
    assert all(
        store.customMetrics["rocksdbGetCount"] <= 4 < store.numRowsTotal
        for store in team_or_week_states
    )
    assert 0 < count_parquet_rows(list_parquet_files() - files_before) < 10
    assert job is ContinuousIngest or not any(
        folders for (_, _, folders), _ in load_spy.call_args_list
    )


def test_ingest_stream_does_not_scan_preexisting_matches(
    spark, workspace, poll, crowded_dir
):
    workspace.store.import_matches(STORED_MATCHES.read(spark, crowded_dir))
    imported_folders = {
        folder.removeprefix(f"{workspace.store.table.path}/")
        for folder in workspace.store.table.folders()
    }
    stored_id = workspace.store.matches().first().game_id
    job = ContinuousIngest(workspace)
    poll(job, [])
    with mock.patch.object(
        Table, "_load", autospec=True, side_effect=Table._load
    ) as load_spy:
        poll(
            job,
            [
                make_delivery(n, "2024-09-09", make_match(n, "2024-09-01"))
                for n in (1, stored_id)
            ],
        )
    assert not any(
        imported_folders.intersection(folders)
        for (_, _, folders), _ in load_spy.call_args_list
    )
    assert collect_tuples(job.read().select("game_id")) == [(1,)]


def test_streaming_and_batch_ingest_share_store_without_duplicates(
    spark, workspace, poll, tmp_path
):
    job = ContinuousIngest(workspace)
    incomplete = make_delivery(
        9, "2024-09-09", make_match(9, "2024-09-01", league=None)
    )
    first, second, third = (
        make_delivery(n, "2024-09-09", make_match(n, "2024-09-01", attendance=n))
        for n in (1, 2, 3)
    )
    poll(job, [first, incomplete])
    batch_df = MATCH_FEED.read(
        spark, made_up.write_tables(tmp_path / "batch", match_feed=[second, incomplete])
    )
    workspace.store.update(batch_df, date(2025, 3, 15), widen=True)
    poll(job, [first, second, third, incomplete])
    stored = sorted(
        collect_tuples(
            workspace.store.table.read().select("game_id", "origin", "attendance")
        )
    )
    assert stored == [(1, "streamed", None), (2, "inserted", 2), (3, "streamed", 3)]
    assert collect_tuples(workspace.store.rejected.read().select("delivery_id")) == [
        (9,)
    ]


def test_chained_queries_run_concurrently_until_stopped(spark, workspace, crowded_dir):
    job = TeamForm(workspace)
    queries = job.start(MATCH_FEED.stream(spark, crowded_dir), every="100 milliseconds")
    for query in queries:
        query.processAllAvailable()
    queries.following.stop()
    queries.awaitTermination()
    assert not queries.writing.isActive
    assert_same_rows(job.read(), run_reference_query("stream_team_form", crowded_dir))
