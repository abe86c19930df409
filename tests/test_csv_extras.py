"""Extra columns in CSV exports are added to the store. The exports written here are synthetic."""

import csv
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchform.cli import main
from matchform.functions import sql
from matchform.jobs.loading import append_csv_lines
from matchform.plans.ingest import append_csv_exports, load_match_csv
from matchform.schema import MATCH_COLUMNS
from matchform.sources.landed import MATCH_CSV_LINES, STORED_MATCHES
from matchform.sources.scratch import create_small_df
from tests.helpers import collect_tuples


def export(extra_header, fields_by_id):
    data_lines = (
        f"{game_id},L,2024-09-01,A,B,{fields}"
        for game_id, fields in fields_by_id.items()
    )
    return [f"game_id,league,date,home_team,away_team,{extra_header}", *data_lines]


def append(workspace, widen=True, **files):
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    schema = "file_name string, line_no long, line string"
    return append_csv_lines(
        workspace, create_small_df(workspace.spark, lines, schema), widen
    )


def read_stored_extras(workspace):
    df = workspace.store.table.read().select(
        "game_id", *map(sql.quoted, workspace.store.extra_columns())
    )
    return dict(df.dtypes[1:]), sorted(collect_tuples(df))


def test_schema_is_inferred_from_stored_lines_only(workspace, no_broadcast):
    first = export(
        "Crowd,note,,blank,crowd",
        {1: '10,"a, ""b""",0,,x', 2: "many,,1,,x", "bad": "few,,2,y,x", 4: "cut"},
    )
    second = export(
        "origin,crowd,wind.speed,checked", {2: "true,20,inf,2024-09-02", 3: ",NaN,3,"}
    )
    assert append(workspace, a=first, a_v2=second, headless=["1,2,3"]) == 3
    types, rows = read_stored_extras(workspace)
    assert list(types) == ["checked", "Crowd", "note", "origin_2", "wind.speed"]
    assert list(types.values()) == [
        "timestamp_ntz",
        "bigint",
        "string",
        "boolean",
        "double",
    ]
    assert rows == [
        (1, None, 10, 'a, "b"', None, None),
        (2, datetime(2024, 9, 2), 20, None, True, None),
        (3, None, None, None, None, 3.0),
    ]


def test_later_exports_preserve_existing_types_and_rows(
    spark, workspace, tmp_path, capsys
):
    (tmp_path / "first.csv").write_text(
        "\n".join(export("code,crowd,share", {1: "x,10,0.5"}))
    )
    main(
        [
            "append-csv",
            "--widen",
            "--data",
            str(tmp_path / "first.csv"),
            "--output",
            workspace.folder,
        ],
        spark,
    )
    assert capsys.readouterr().out == "Matches added: 1\n"
    files_before = {
        path: path.read_bytes()
        for path in Path(workspace.store.table.path).rglob("*.parquet")
    }

    later_export = export("SHARE,crowd,code,other", {1: "9,9,9,9", 2: "1,20.0,007,9"})
    assert append(workspace, widen=False, later=later_export) == 1
    version = workspace.store.table.version()
    assert append(workspace, later=later_export) == append(workspace) == 0
    with pytest.raises(ValueError, match="does not match"):
        append(workspace, unfit=export("crowd", {3: "many"}))

    expected_types = {"code": "string", "crowd": "bigint", "share": "double"}
    assert read_stored_extras(workspace) == (
        expected_types,
        [(1, "x", 10, 0.5), (2, "007", 20, 1.0)],
    )
    assert workspace.store.table.version() == version
    assert files_before and all(
        path.read_bytes() == content for path, content in files_before.items()
    )


def test_landed_exports_match_python_csv_reader(spark, small_dir):
    lines = pq.read_table(MATCH_CSV_LINES.path(small_dir)).to_pylist()
    line_lookup = {(row["file_name"], row["line_no"]): row["line"] for row in lines}
    expected = {
        row.game_id: (tuple(row), {})
        for row in STORED_MATCHES.read(spark, small_dir).collect()
    }
    for row in (
        load_match_csv(spark, small_dir)
        .filter("status = 'ok'")
        .orderBy("file_name", "line_no")
        .collect()
    ):
        fields = zip(
            *csv.reader(
                [line_lookup[row.file_name, 1], line_lookup[row.file_name, row.line_no]]
            )
        )
        extras = {
            name: text
            for name, text in fields
            if name not in MATCH_COLUMNS and text not in ("", "NaN")
        }
        expected[row.game_id] = tuple(row[name] for name in MATCH_COLUMNS), extras

    actual = append_csv_exports(spark, small_dir).toArrow().to_pylist()

    assert sorted(row["game_id"] for row in actual) == sorted(expected) and len(
        actual[0]
    ) > len(MATCH_COLUMNS)
    for row in actual:
        values, extras = expected[row["game_id"]]
        assert tuple(row.pop(name) for name in MATCH_COLUMNS) == values
        assert {name for name, value in row.items() if value is not None} == set(extras)
        assert all(
            str(row[name]).lower() == text.lower() or row[name] == float(text)
            for name, text in extras.items()
        )
