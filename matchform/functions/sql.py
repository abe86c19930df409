"""Builders for Spark SQL identifiers, literals and basic expressions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date


def quoted(name: str) -> str:
    """Quote a column name as an identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return a double literal at full precision."""
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def timestamp(value: date) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal. A date without a time is interpreted as midnight."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct(fields: Mapping[str, str] | Iterable[str]) -> str:
    """Build a struct from a mapping of field names to expressions, or from column names."""
    field_exprs = (
        fields
        if isinstance(fields, Mapping)
        else {name: quoted(name) for name in fields}
    )
    return f"named_struct({', '.join(f'{text(name)}, {expr}' for name, expr in field_exprs.items())})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` generator that explodes each input row into one row per record of named expressions."""
    return f"inline({array(struct(record) for record in records)})"


def window(partition_by: Iterable[str], order_by: Sequence[str] = ()) -> str:
    """Build a window specification without a frame clause."""
    return f"PARTITION BY {', '.join(partition_by)}" + (
        f" ORDER BY {', '.join(order_by)}" if order_by else ""
    )


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert a mapping of names to expressions into a list of ``<expression> AS <name>`` items."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
