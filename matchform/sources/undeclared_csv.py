"""Schema inference for CSV files that have no declared schema and whose columns may differ between files."""

from collections.abc import Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.operators.lookup import lookup_join
from matchform.sources.inference import EXPORT_SPELLING, MISSING, ONLY_TEXT, type_name
from matchform.sources.match_csv import (
    split_fields_expr,
    extract_headers,
    repartition_for_parsing,
)
from matchform.sources.scratch import materialize

# Each distinct header name becomes a column. Exceeding this limit suggests that files are missing their header row.
MAX_COLUMNS = 2_000

_LINE_KEY = ("file_name", "line_no")


class InferredCsv(NamedTuple):
    """A per-file profile of the ``columns``, the typed ``rows`` of all files, and the ``skipped`` lines."""

    columns: DataFrame
    rows: DataFrame
    skipped: DataFrame


def infer_and_load(lines_df: DataFrame) -> InferredCsv:
    """Infer a schema from all rows of ``file_name``, ``line_no`` and ``line``, without sampling, and load the data.

    Each column has a ``file_type`` per file and a ``merged_type`` across files. ``first_text_line`` is the first line
    that forces it to text. Header names are matched exactly, and a duplicate name resolves to its first occurrence.
    Skipped lines have a ``reason``: ``no_header`` (missing or invalid header), ``repeated_header`` or ``malformed``.
    """
    headers_df = materialize(extract_headers(lines_df).filter("_names IS NOT NULL"))
    reason_expr = """CASE WHEN _names IS NULL THEN 'no_header' WHEN line = _header THEN 'repeated_header'
        WHEN NOT (array_size(fields) <=> array_size(_names)) THEN 'malformed' END AS reason"""
    parsed_df = materialize(
        lookup_join(
            repartition_for_parsing(
                lines_df.filter("line_no != 1").select(*_LINE_KEY, "line")
            ),
            headers_df,
            ["file_name"],
        )
        .selectExpr("*", f"{split_fields_expr('line')} AS fields")
        .selectExpr("*", reason_expr)
        .selectExpr(
            *_LINE_KEY, "reason", "fields", "if(reason IS NULL, NULL, line) AS line"
        )
    )
    valid_df = parsed_df.filter("reason IS NULL")
    skipped_df = parsed_df.filter("reason IS NOT NULL").drop("fields")
    file_stats_df = materialize(_describe_columns_by_file(valid_df, headers_df))
    merged_types_df = materialize(
        file_stats_df.groupBy("column_name").agg(
            F.expr(f"{type_name('bit_and(bits)')} AS merged_type")
        )
    )
    columns_df = lookup_join(
        file_stats_df, merged_types_df, ["column_name"]
    ).selectExpr(
        "file_name",
        "column_name",
        "n_present",
        "n_missing",
        f"{type_name('bits')} AS file_type",
        "merged_type",
        "first_text_line",
    )
    return InferredCsv(
        columns_df, _aligned(valid_df, headers_df, merged_types_df), skipped_df
    )


def _describe_columns_by_file(valid_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    cells_df = valid_df.selectExpr(*_LINE_KEY, "posexplode(fields) AS (place, field)")
    type_masks_df = cells_df.selectExpr(
        *_LINE_KEY, "place", f"{EXPORT_SPELLING.fitting_types('field')} AS bits"
    )
    stats_df = type_masks_df.groupBy("file_name", "place").agg(
        F.expr(f"count_if(bits != {MISSING}) AS n_present"),
        F.expr(f"count_if(bits = {MISSING}) AS n_missing"),
        F.expr("bit_and(bits) AS bits"),
        F.expr(f"min(if(bits = {ONLY_TEXT}, line_no, NULL)) AS first_text_line"),
    )
    names_df = headers_df.selectExpr("*", "posexplode(_names) AS (place, column_name)")
    unique_names_df = names_df.filter(
        "array_position(_names, column_name) = place + 1"
    ).drop("_header", "_names")
    empty_file_defaults = {"n_present": 0, "n_missing": 0, "bits": MISSING}
    return unique_names_df.join(stats_df, ["file_name", "place"], "left").fillna(
        empty_file_defaults
    )


def _aligned(
    valid_df: DataFrame, headers_df: DataFrame, merged_types_df: DataFrame
) -> DataFrame:
    """Align valid lines to the merged schema: ``_file_name``, ``_line_no`` and one typed column per header name."""
    column_types = dict(sorted(merged_types_df.take(MAX_COLUMNS + 1)))
    if len(column_types) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} different columns")
    positions_expr = sql.array(
        f"int(array_position(_names, {sql.text(name)})) - 1" for name in column_types
    )
    joined_df = lookup_join(
        valid_df,
        headers_df.selectExpr(
            "file_name", f"CAST({positions_expr} AS ARRAY<INT>) AS places"
        ),
        ["file_name"],
    )
    value_exprs = (
        EXPORT_SPELLING.typed(f"get(fields, places[{i}])", dtype)
        for i, dtype in enumerate(column_types.values())
    )
    return joined_df.selectExpr(*_LINE_KEY, *value_exprs).toDF(
        *make_unique_names(["_file_name", "_line_no", *column_types])
    )


def make_unique_names(names: Sequence[str]) -> Iterator[str]:
    """Add a numeric suffix to empty or duplicate names, comparing case-insensitively as Spark does."""
    seen = {""}
    for name in names:
        suffixed_names = (f"{name}_{suffix}" for suffix in count(2))
        unique_name = next(
            candidate
            for candidate in chain([name], suffixed_names)
            if candidate.lower() not in seen
        )
        seen.add(unique_name.lower())
        yield unique_name
