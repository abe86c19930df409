"""Line-by-line parser for CSV match exports from external systems.

Spark's CSV source maps columns by position and tolerates malformed quoting. Column order varies between
these exports, and malformed lines must be reported rather than parsed on a best-effort basis, so each line
is split with a strict regex and mapped to the header of its own file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, TimestampNTZType

from matchform.functions import sql
from matchform.functions.numeric import finite_or_null
from matchform.operators.lookup import lookup_join
from matchform.operators.ordered import OrderedGroups
from matchform.operators.top import deduplicate_by_key
from matchform.schema import (
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    METRIC_COLUMNS,
    REQUIRED_COLUMNS,
)
from matchform.sources.inference import DATE, DECIMAL
from matchform.sources.scratch import materialize

DEFAULT_LEAGUE = "default"

# Tokens that exports use for non-finite metrics. They are parsed as null.
NON_FINITE_WORDS = ("NaN", "inf", "-inf")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0)?\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as rows of ``file_name``, ``line_no`` (1-based) and ``line``."""
    lines_df = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )
    )
    numbered_df = OrderedGroups.of(lines_df, ["file_name"], ["block", "place"]).number(
        lines_df, "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-header line, adding a ``status`` and the typed match columns.

    The status is the first of the following that applies, or else ``ok``. Match columns are null unless it is ``ok``.

    * ``malformed``: null line, missing header, invalid quoting, or a field count that differs from the header's.
    * ``bad_value``: a number or date that cannot be parsed.
    * ``incomplete``: missing match id, league, date or team.
    """
    positions_expr = sql.array(
        f"CAST(array_position(_names, {sql.text(name)}) AS INT)"
        for name in MATCH_COLUMNS
    )
    headers_df = extract_headers(lines_df).selectExpr(
        "file_name", "array_size(_names) AS _width", f"{positions_expr} AS _positions"
    )
    input_columns = [sql.quoted(name) for name in lines_df.columns]
    has_bad_value = " OR ".join(
        f"(_text_{name} IS NOT NULL AND {name} IS NULL)" for name in MATCH_COLUMNS
    )
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    status_expr = (
        f"CASE WHEN _fits IS NOT TRUE THEN 'malformed' WHEN {has_bad_value} THEN 'bad_value' "
        f"WHEN {is_incomplete} THEN 'incomplete' ELSE 'ok' END"
    )
    value_exprs = {
        f.name: finite_or_null(f.name) if isinstance(f.dataType, DoubleType) else f.name
        for f in MATCH_SCHEMA
    }
    return (
        lookup_join(
            repartition_for_parsing(lines_df.filter("line_no != 1")),
            headers_df,
            ["file_name"],
        )
        .selectExpr("*", f"{split_fields_expr('line')} AS _fields")
        .selectExpr(
            *input_columns,
            "array_size(_fields) = _width AS _fits",
            f"{_raw_values_expr()} AS _texts",
        )
        .selectExpr(
            *input_columns,
            "_fits",
            *(
                f"get(_texts, {i}) AS _text_{name}"
                for i, name in enumerate(MATCH_COLUMNS)
            ),
        )
        .selectExpr(
            "*",
            *(f"{_cast_field_expr(field)} AS {field.name}" for field in MATCH_SCHEMA),
        )
        .selectExpr(*input_columns, f"{status_expr} AS status", *MATCH_COLUMNS)
        .selectExpr(
            *input_columns,
            "status",
            *(
                f"if(status = 'ok', {expr}, NULL) AS {name}"
                for name, expr in value_exprs.items()
            ),
        )
    )


def deduplicate_exports(valid_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep one row per match. A re-exported season sorts after the original, so its corrections take precedence."""
    return deduplicate_by_key(valid_df, ["game_id"], ["file_name", "line_no"]).select(
        *MATCH_COLUMNS, *extra_columns
    )


def extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line as ``_header`` and its fields as ``_names`` (null if the quoting is invalid)."""
    first_lines_df = (
        lines_df.filter("line_no = 1")
        .groupBy("file_name")
        .agg(F.min("line").alias("_header"))
    )
    return first_lines_df.selectExpr("*", f"{split_fields_expr('_header')} AS _names")


def repartition_for_parsing(lines_df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. Text compresses well, so the input may have too few for parsing."""
    n_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    return (
        lines_df.repartition(n_cores, "file_name", "line_no")
        if lines_df.rdd.getNumPartitions() < n_cores
        else lines_df
    )


def split_fields_expr(line_col: str) -> str:
    """Return a SQL expression that splits a line into unquoted fields, or is null if the quoting is invalid."""
    raw_fields = f"regexp_extract_all(concat(',', {line_col}), {sql.text(f',({_FIELD_PATTERN})')}, 1)"
    unquoted_field = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return (
        f"""CASE WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',') """
        f"WHEN {line_col} RLIKE {sql.text(_VALID_LINE_PATTERN)} THEN transform({raw_fields}, field -> {unquoted_field}) END"
    )


def _raw_values_expr() -> str:
    """Return a SQL expression for a line's raw strings in match column order, with null for missing values."""
    metric_indices = ", ".join(
        str(MATCH_COLUMNS.index(name)) for name in METRIC_COLUMNS
    )
    field = "get(_fields, position - 1)"
    non_finite_literals = ", ".join(map(sql.text, NON_FINITE_WORDS))
    is_missing = f"{field} = '' OR (column_no IN ({metric_indices}) AND {field} IN ({non_finite_literals}))"
    is_league_absent = f"column_no = {MATCH_COLUMNS.index('league')} AND position = 0"
    raw_value = f"CASE WHEN {is_league_absent} THEN {sql.text(DEFAULT_LEAGUE)} WHEN NOT ({is_missing}) THEN {field} END"
    return f"transform(_positions, (position, column_no) -> {raw_value})"


def _cast_field_expr(field: StructField) -> str:
    """Return a SQL expression that casts a match column's raw string to its type, or is null if parsing fails."""
    raw_col = f"_text_{field.name}"
    match field.dataType:
        case LongType():
            pattern = _INTEGER_PATTERN
            value = f"substring_index({raw_col}, '.', 1)"
        case DoubleType():
            pattern, value = DECIMAL, raw_col
        case TimestampNTZType():
            pattern, value = DATE, raw_col
        case _:
            return raw_col
    return f"if({raw_col} RLIKE {sql.text(pattern)}, try_cast({value} AS {field.dataType.simpleString()}), NULL)"
