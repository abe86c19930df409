"""Spark SQL expression builders for text. Whitespace means space and the ASCII controls from tab to carriage return."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: str) -> str:
    """Return SQL that splits text on whitespace and drops empty strings."""
    return rf"array_remove(split(regexp_replace({text}, r'[\t-\r]', ' '), ' '), '')"


def split_line_words(line: str) -> str:
    """Return SQL that splits a non-blank line into words. Most lines are single-spaced and skip the regex replace."""
    has_irregular_spacing = " OR ".join(
        f"contains({line}, '{whitespace}')" for whitespace in ("  ", *"\t\v\f\r")
    )
    return rf"split(trim(if({has_irregular_spacing}, regexp_replace({line}, r'\s+', ' '), {line})), ' ')"


def split_lines(text: str) -> str:
    """Return SQL that splits text on line feeds, keeping empty lines."""
    return rf"split({text}, '\n')"


def has_word(text: str) -> str:
    """Return SQL that checks whether text contains a non-whitespace character."""
    return f"trim(LEADING ' \t\n\v\f\r' FROM {text}) != ''"


def let(body: str, **bindings: str) -> str:
    """Evaluate each expression once and bind it to a name visible to later bindings and the body.

    The optimizer may inline a column's expression into a lambda that references it, where it is re-evaluated for
    every element. Binding the expression here prevents that.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def let_column(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a column once and pass it to ``body``. This is the Column API equivalent of ``let``."""
    return F.transform(F.array(value), body)[0]
