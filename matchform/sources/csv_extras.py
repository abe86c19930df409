"""Parsing and type inference for CSV match export columns that are outside the match schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import sql
from matchform.functions.numeric import nullify_non_finite
from matchform.operators.lookup import lookup_join
from matchform.schema import MATCH_COLUMNS
from matchform.sources.inference import EXPORT_SPELLING, infer_columns
from matchform.sources.match_csv import split_fields_expr
from matchform.sources.scratch import materialize
from matchform.sources.undeclared_csv import MAX_COLUMNS, make_unique_names


def with_extra_columns(
    matches: DataFrame,
    headers: DataFrame,
    known_types: Mapping[str, str],
    reserved_names: Sequence[str],
    evolve_schema: bool,
) -> DataFrame:
    """Return the match columns of valid lines, plus the extra fields parsed from ``line`` and named by ``headers``.

    Only columns in ``known_types`` are included unless ``evolve_schema`` is set. Names are case-insensitive, and a
    duplicate name resolves to its first field. A name that is in ``reserved_names`` or differs from a match column
    only in case gets a numeric suffix. Unnamed and empty columns are dropped.

    Types are inferred from all the given lines, and a known type is kept if the values are compatible with it.
    """
    types_by_name = {name.lower(): data_type for name, data_type in known_types.items()}
    is_extra = f"name NOT IN ({', '.join(map(sql.text, ('', *MATCH_COLUMNS)))})"
    used_headers = headers.join(
        matches.select("file_name").distinct(), "file_name", "left_semi"
    )
    headers = materialize(
        used_headers.selectExpr(
            "file_name", f"transform(_names, name -> if({is_extra}, name, '')) AS names"
        )
    )
    columns = {
        key: name
        for key, name in _map_extra_column_names(headers, reserved_names).items()
        if evolve_schema or name.lower() in types_by_name
    }
    if not columns:
        return matches.select(*MATCH_COLUMNS)
    fields = {f"_extra_{index}": name for index, name in enumerate(columns.values())}
    text_exprs = {
        field: _field_text_expr(index, types_by_name.get(name.lower()))
        for index, (field, name) in enumerate(fields.items())
    }
    with_positions = lookup_join(
        matches, _find_column_positions(headers, list(columns)), ["file_name"]
    )
    parsed = materialize(
        with_positions.withColumn(
            "_fields", F.expr(split_fields_expr("line"))
        ).selectExpr(*MATCH_COLUMNS, *sql.alias_exprs(text_exprs))
    )
    cast_exprs = {
        sql.quoted(fields[field]): EXPORT_SPELLING.typed(
            field,
            _resolve_read_type(inferred_type, types_by_name.get(fields[field].lower())),
        )
        for field, (inferred_type, _) in infer_columns(
            parsed, list(fields), EXPORT_SPELLING
        ).items()
        if inferred_type != "empty"
    }
    return nullify_non_finite(
        parsed.selectExpr(*MATCH_COLUMNS, *sql.alias_exprs(cast_exprs))
    )


def _map_extra_column_names(
    headers: DataFrame, reserved_names: Sequence[str]
) -> dict[str, str]:
    """Map each lowercased extra header name to a unique output column name."""
    header_names = headers.selectExpr("explode(names) AS name").filter("name != ''")
    canonical_names = dict(
        sorted(
            header_names.groupBy(F.lower("name"))
            .agg(F.min("name"))
            .take(MAX_COLUMNS + 1)
        )
    )
    if len(canonical_names) > MAX_COLUMNS:
        raise ValueError(f"The headers name more than {MAX_COLUMNS} extra columns")
    existing_names = dict.fromkeys([*MATCH_COLUMNS, *reserved_names])
    return dict(
        zip(
            canonical_names,
            list(make_unique_names([*existing_names, *canonical_names.values()]))[
                len(existing_names) :
            ],
        )
    )


def _find_column_positions(
    headers: DataFrame, lowercase_names: Sequence[str]
) -> DataFrame:
    """Return the zero-based position of each named column in each file's header, or -1 if it is absent."""
    positions_expr = sql.array(
        f"int(array_position(keys, {sql.text(name)})) - 1" for name in lowercase_names
    )
    lowercase_headers = headers.selectExpr(
        "file_name", "transform(names, name -> lower(name)) AS keys"
    )
    return lowercase_headers.selectExpr("file_name", f"{positions_expr} AS _places")


def _field_text_expr(index: int, known_type: str | None) -> str:
    """Build the expression for a column's text. Some exports write 2 as 2.0, so strip ``.0`` from integer columns."""
    field = f"get(_fields, _places[{index}])"
    return (
        rf"regexp_replace({field}, r'(?<=\d)\.0\z', '')"
        if known_type in ("int", "bigint")
        else field
    )


def _resolve_read_type(inferred_type: str, known_type: str | None) -> str:
    """Return the type to read a column as. Known strings stay strings; known floats read whole numbers as double."""
    if known_type == "string":
        return known_type
    return (
        "double"
        if inferred_type == "bigint" and known_type in ("float", "double")
        else inferred_type
    )
