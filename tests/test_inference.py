"""Schema inference considers all values. The CSV data and its errors are synthetic."""

import csv
import re
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from matchform.jobs.loading import load_csv_with_inferred_schema
from matchform.models.split import with_split
from matchform.plans.ingest import infer_csv_schema
from matchform.plans.inputs import build_modeling_from_feed
from matchform.plans.models import model_undeclared_columns
from matchform.sources.scratch import create_small_df
from tests import brute_force
from tests.helpers import collect_tuples

VALUES_BY_TYPE = {
    "empty": ["", "NaN"],
    "bigint": ["0", "+7", "-9223372036854775808", "007"],
    "double": ["2.0", "9223372036854775808", "1.", "-.5e-3", "inf", "-inf", "1e999"],
    "boolean": ["true", "FaLsE"],
    "timestamp": ["2024-02-29", "2023-03-12 02:30:00"],
    "string": [
        " 1",
        "1\n",
        "１",
        "1d",
        "0x1p3",
        ".",
        "nan",
        "+inf",
        "t",
        "falſe",
        "2023-02-29",
        "2024-01-01 24:00:00",
    ],
}


def test_files_are_merged_by_column_name_and_invalid_lines_quarantined(
    spark, workspace, either_join
):
    files = {
        "a": [
            "n,when,flag,n,N",
            "1,2024-01-02,true,ignored,x",
            '"2","",NaN,,y',
            "n,when,flag,n,N",
            "1,2",
            None,
        ],
        "b": ["flag,n,,none", "1,2.5,inf,", 'say "so",1,1,', '"a,b",3,-inf,'],
        "only header": ["n"],
        "broken": ['"n', "1"],
    }
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    lines = create_small_df(
        spark,
        [*lines, ("headless", 2, "1")],
        "file_name STRING, line_no BIGINT, line STRING",
    )

    assert sorted(collect_tuples(load_csv_with_inferred_schema(workspace, lines))) == [
        ("a", "N", 2, 0, "string", "string", 2),
        ("a", "flag", 1, 1, "boolean", "string", None),
        ("a", "n", 2, 0, "bigint", "double", None),
        ("a", "when", 1, 1, "timestamp", "timestamp", None),
        ("b", "", 2, 0, "double", "double", None),
        ("b", "flag", 2, 0, "string", "string", 4),
        ("b", "n", 2, 0, "double", "double", None),
        ("b", "none", 0, 2, "empty", "empty", None),
        ("only header", "n", 0, 0, "empty", "double", None),
    ]
    loaded_df = workspace.table("csv_rows").read()
    assert loaded_df.columns == [
        "_file_name",
        "_line_no",
        "_2",
        "N",
        "flag",
        "n_2",
        "none",
        "when",
    ]
    assert sorted(collect_tuples(loaded_df)) == [
        ("a", 2, None, "x", "true", 1.0, None, datetime(2024, 1, 2)),
        ("a", 3, None, "y", None, 2.0, None, None),
        ("b", 2, np.inf, None, "1", 2.5, None, None),
        ("b", 4, -np.inf, None, "a,b", 3.0, None, None),
    ]
    assert sorted(
        collect_tuples(workspace.table("csv_skipped_lines").read().drop("line"))
    ) == [
        ("a", 4, "repeated_header"),
        ("a", 5, "malformed"),
        ("a", 6, "malformed"),
        ("b", 3, "malformed"),
        ("broken", 2, "no_header"),
        ("headless", 2, "no_header"),
    ]


def reference_infer_type(values):
    def is_timestamp(value):
        return re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", value) and pd.notna(
            pd.to_datetime(value, "coerce")
        )

    type_checks = {
        "empty": lambda value: False,
        "bigint": lambda value: re.fullmatch(r"[+-]?[0-9]+", value)
        and -(2**63) <= int(value) < 2**63,
        "double": re.compile(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf"
        ).fullmatch,
        "boolean": lambda value: value.lower() in ("true", "false"),
        "timestamp": is_timestamp,
    }
    return next(
        (
            type_name
            for type_name, is_valid in type_checks.items()
            if all(map(is_valid, values))
        ),
        "string",
    )


def test_inferred_export_types_match_reference_implementation(spark, small_dir):
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    headers = {}
    cells = defaultdict(dict)
    for row in (
        pq.read_table(f"{small_dir}/match_csv_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        if row["line"] and re.fullmatch(
            f"{field_pattern}(,{field_pattern})*", row["line"]
        ):
            (fields,) = csv.reader([row["line"]])
            header = headers.setdefault(row["file_name"], fields)
            for name, value in (
                zip(header, fields)
                if len(header) == len(fields) and header != fields
                else ()
            ):
                cells[row["file_name"], name][row["line_no"]] = value
    non_null = {
        key: {n: v for n, v in values_by_line.items() if v not in ("", "NaN")}
        for key, values_by_line in cells.items()
    }
    column_names = {name for _, name in cells}
    merged_types = {
        name: reference_infer_type(
            [v for key in cells if key[1] == name for v in non_null[key].values()]
        )
        for name in column_names
    }
    expected = set()
    for key, values_by_line in non_null.items():
        first_string_line = min(
            (
                n
                for n, value in values_by_line.items()
                if reference_infer_type([value]) == "string"
            ),
            default=None,
        )
        expected.add(
            (
                *key,
                len(values_by_line),
                len(cells[key]) - len(values_by_line),
                reference_infer_type(values_by_line.values()),
                merged_types[key[1]],
                first_string_line,
            )
        )
    assert set(collect_tuples(infer_csv_schema(spark, small_dir))) == expected


def test_empty_input_infers_no_columns(spark, empty_dir):
    assert infer_csv_schema(spark, empty_dir).isEmpty()


@pytest.fixture
def own_csv(tmp_path):
    """Write a modeling CSV with user-defined columns, some of which collide with the jobs' internal column names."""
    ids = np.arange(200)
    columns = {
        "game_id": ids,
        "is_home": True,
        "league": "L",
        "team": "007",
        "season": "2023/2024",
        "noted at": "2024-05-01 10:00:00.25",
        "prepared": np.where(ids % 2, 'a, "b"\r\nc', "NaN"),
        "split": np.where(ids == 150, "n/a", ids.astype(str)),
        "shots (all.in)": ids % 17,
        "rare": np.where(ids % 3, np.nan, ids),
        "target_xg": 1 + ids % 17 / 2,
    }
    pd.DataFrame(columns).to_csv(tmp_path / "own.csv", index=False)
    return str(tmp_path / "own.csv")


def test_model_with_extra_feed_columns_matches_pandas(spark, small_dir):
    split_pdf = with_split(build_modeling_from_feed(spark, small_dir)).toPandas()
    pdf = split_pdf.drop(columns=["split", "fold"])
    is_train = split_pdf.split == "train"
    numeric_pdf = pdf.select_dtypes("number").drop(columns="game_id")
    features = numeric_pdf.drop(columns=["target_xg", "target_np_xg"]).dropna(
        axis=1, thresh=len(pdf) / 2
    )
    predictions = brute_force.least_squares(
        features.fillna(features[is_train].median()), pdf.target_xg, is_train
    )

    actual = (
        model_undeclared_columns(spark, small_dir)
        .toPandas()
        .set_index("column_name")
        .loc[pdf.columns]
    )

    assert actual.index[actual.role == "feature"].tolist() == features.columns.tolist()
    expected_kinds = {
        "fetched_at": "timestamp",
        "home_shots": "number",
        "remarks": "text",
        "season": "text",
    }
    assert actual.kind[list(expected_kinds)].to_dict() == expected_kinds
    assert actual.n_missing.tolist() == (pdf.isna() | (pdf == "")).sum().tolist()
    np.testing.assert_allclose(
        actual.r, numeric_pdf.corrwith(pdf.target_xg).reindex(pdf.columns), atol=1e-9
    )
    for split in ("train", "test"):
        labels = pdf.target_xg[split_pdf.split == split]
        np.testing.assert_allclose(
            actual[f"{split}_mse"], brute_force.mse(predictions, labels)
        )
