"""Tests for loading CSV exports. The input lines are synthetic, and many are deliberately invalid."""

import csv
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from matchform.jobs.loading import load_csv_lines
from matchform.plans.features import process_csv_files
from matchform.plans.ingest import load_match_csv
from matchform.schema import (
    CSV_LINE_SCHEMA,
    MATCH_COLUMNS,
    METRIC_COLUMNS,
    REQUIRED_COLUMNS,
)
from matchform.sources.landed import MATCH_CSV_LINES, STORED_MATCHES
from matchform.sources.match_csv import parse_lines, read_lines
from tests import made_up
from tests.helpers import assert_same_rows, session_settings, collect_tuples

HEADER = 'note,"game_id",date,home_team,away_team,home_goals,home_xg'

# Each case is (raw line, expected status, subset of the expected values).
LINE_CASES = [
    (
        "x,1,2024-02-29,A,B,2,1.5",
        "ok",
        {"date": datetime(2024, 2, 29), "league": "default", "away_xg": None},
    ),
    (
        ",2.0,2024-03-10 02:30:00,A,B,+2.0,-1e-2",
        "ok",
        {"game_id": 2, "date": datetime(2024, 3, 10, 2, 30), "home_xg": -0.01},
    ),
    (
        '"",3,2024-01-01,"A, ""B""", C ,"7",""',
        "ok",
        {"home_team": 'A, "B"', "away_team": " C ", "home_goals": 7},
    ),
    (
        ",9007199254740993,2024-01-01,NaN,inf,NaN,-inf",
        "ok",
        {"game_id": 2**53 + 1, "home_team": "NaN", "home_goals": None},
    ),
    (
        '"' + 'long "" ,' * 20_000 + '",5,2024-01-01,A,B,,1e999',
        "ok",
        {"game_id": 5, "home_xg": None},
    ),
    (None, "malformed", {}),
    ("", "malformed", {}),
    (",1,2024-01-01,A,B,2", "malformed", {}),
    (",1,2024-01-01,A,B,2,1.5,", "malformed", {}),
    (',1,2024-01-01,"A,B,2,1.5', "malformed", {}),
    (',1,2024-01-01,A"s,B,2,1.5', "malformed", {}),
    (',1,2024-01-01,"A" ,B,2,1.5', "malformed", {}),
    (HEADER, "bad_value", {}),
    (",1,2023-02-29,A,B,2,1.5", "bad_value", {}),
    (",1,2024-1-1,A,B,2,1.5", "bad_value", {}),
    (",1,2024-01-01 24:00:00,A,B,2,1.5", "bad_value", {}),
    (",1,2024-01-01,A,B,2.5,1.5", "bad_value", {}),
    (",1,2024-01-01,A,B, 2,1.5", "bad_value", {}),
    (',1,2024-01-01,A,B,2,"1,5"', "bad_value", {}),
    (",1,2024-01-01,A,B,2,1.5d", "bad_value", {}),
    (",NaN,2024-01-01,A,B,2,1.5", "bad_value", {}),
    (",9223372036854775808,2024-01-01,A,B,2,1.5", "bad_value", {}),
    (",,2024-01-01,A,B,two,1.5", "bad_value", {}),
    (",,2024-01-01,A,B,2,1.5", "incomplete", {}),
    (',1,2024-01-01,"",B,2,1.5', "incomplete", {}),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        ("a.csv", 1, HEADER),
        *(
            ("a.csv", line_no, line)
            for line_no, (line, _, _) in enumerate(LINE_CASES, start=2)
        ),
    ]
    rows += [
        ("headless.csv", 2, LINE_CASES[0][0]),
        ("null.csv", 1, None),
        ("null.csv", 2, LINE_CASES[0][0]),
    ]
    rows += [
        ("b.csv", 1, "league,away_team,home_team,date,game_id"),
        ("b.csv", 2, ",B,A,2024-01-01,1"),
    ]
    return spark.createDataFrame(
        [(line_id, *row) for line_id, row in enumerate(rows)], CSV_LINE_SCHEMA
    )


@pytest.fixture(scope="module")
def parsed(lines):
    return {(row.file_name, row.line_no): row for row in parse_lines(lines).collect()}


@pytest.mark.parametrize("index", range(len(LINE_CASES)))
def test_parsed_line_has_expected_status_and_values(parsed, index):
    _, status, values = LINE_CASES[index]
    row = parsed["a.csv", index + 2]
    assert row.status == status
    expected = values if status == "ok" else dict.fromkeys(MATCH_COLUMNS)
    assert {name: row[name] for name in expected} == expected


def test_each_file_is_parsed_with_its_own_header(parsed):
    statuses = [
        parsed[file_name, 2].status
        for file_name in ("headless.csv", "null.csv", "b.csv")
    ]
    assert statuses == ["malformed", "malformed", "incomplete"]


def test_invalid_lines_are_quarantined_with_raw_text(
    workspace, lines, small_tasks, no_broadcast
):
    valid_df, rejected_df = load_csv_lines(
        workspace, lines.filter("file_name = 'a.csv'")
    )
    assert valid_df.count() == 5
    assert collect_tuples(rejected_df.orderBy("line_no").select("line", "status")) == [
        case[:2] for case in LINE_CASES[5:]
    ]


def test_line_numbers_preserve_order_across_file_splits(spark, tmp_path, small_tasks):
    raw_lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "a.csv").write_text("\r\n".join(raw_lines) + "\r\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        numbered_df = read_lines(spark, str(tmp_path)).select("line_no", "line")
    assert sorted(collect_tuples(numbered_df)) == list(enumerate(raw_lines, start=1))


def test_repeated_export_does_not_duplicate_matches(spark, workspace, tmp_path):
    stored_matches = [
        made_up.make_match(
            game_id, "2024-03-10 02:30:00.000123", name, home_xg=0.1 + 0.2
        )
        for game_id, name in enumerate(
            [
                *made_up.EDGE_CASE_NAMES,
                "lone\rreturn",
                "\r",
                '"',
                '""',
                "\0",
                "\t",
                "\ufeff",
            ]
        )
    ]
    matches_df = STORED_MATCHES.read(
        spark, made_up.write_tables(tmp_path, stored_matches=stored_matches)
    )
    workspace.export("matches").replace(matches_df)
    assert_same_rows(
        workspace.export("matches").replace(matches_df), matches_df, tolerance=0
    )


def read_with_python(data_dir):
    """Parse the shared exports with Python's csv module and return the valid rows keyed by line ID."""
    lines = pq.read_table(MATCH_CSV_LINES.path(data_dir)).to_pylist()
    valid_rows = {}
    for line in sorted(lines, key=lambda line: (line["file_name"], line["line_no"])):
        try:
            fields = next(csv.reader([line["line"] or ""], strict=True), [])
            if line["line_no"] == 1:
                header = fields
                continue
            raw_row = {"league": "default"} | dict(zip(header, fields, strict=True))
            row = {name: raw_row[name] for name in REQUIRED_COLUMNS}
            row |= {
                "game_id": int(raw_row["game_id"]),
                "date": datetime.fromisoformat(raw_row["date"]),
            }
            for name in METRIC_COLUMNS:
                parse = int if name.endswith(("goals", "completions")) else float
                is_missing = raw_row.get(name, "") in ("", "NaN", "inf", "-inf")
                row[name] = (
                    None if is_missing else parse(raw_row[name].removesuffix(".0"))
                )
        except (csv.Error, ValueError):
            continue
        if all(row[name] for name in REQUIRED_COLUMNS):
            valid_rows[line["line_id"]] = row
    return valid_rows


def test_loaded_exports_match_python_csv_reader(spark, small_dir):
    loaded = load_match_csv(spark, small_dir).filter("status = 'ok'").collect()
    assert {
        row.line_id: {name: row[name] for name in MATCH_COLUMNS} for row in loaded
    } == read_with_python(small_dir)
