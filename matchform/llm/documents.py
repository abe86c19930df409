"""Helpers for keying documents and adding result columns while preserving their other columns."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Replaces a null id so that those documents sort last.
NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> Column:
    """Return a document's join and sort key: its id, plus a text hash to disambiguate duplicate or null ids."""
    return F.expr(
        f"named_struct('id', coalesce(bigint(doc_id), {NULL_ID_SENTINEL}L), 'digest', xxhash64(text))"
    )


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.expr("binary(coalesce(text, ''))")


def select_key_and_bytes(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and its ``text`` as bytes."""
    return docs.select(document_key().alias("key"), text_bytes().alias("text"))


def get_unused_column_name(df: DataFrame) -> str:
    """Return a name that is neither an existing column name nor a prefix of one."""
    candidates = (f"_spare_{i}" for i in count())
    return next(
        name
        for name in candidates
        if not any(column.lower().startswith(name) for column in df.columns)
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as top-level columns."""
    temp_name = get_unused_column_name(docs)
    docs = docs.withColumn(temp_name, struct_col)
    return docs.withColumns(
        {name: F.col(temp_name)[name] for name in docs.schema[temp_name].dataType.names}
    ).drop(temp_name)


def join_document_results(
    docs: DataFrame,
    results_df: DataFrame,
    transform_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Left join ``results_df``, which must have at most one row per ``key``, onto the documents.

    If ``transform_fn`` is given, add the fields of the struct it returns instead. It receives the matched row as a
    struct, which is null for unmatched documents.
    """
    temp_name = get_unused_column_name(docs)
    result_struct = F.col(temp_name)
    key_name = f"{temp_name}_key"
    # Compute the join key as a separate column so the text is shuffled only if it is needed downstream.
    keyed_df = docs.withColumn(key_name, document_key())
    joined_df = keyed_df.join(
        results_df.select(F.struct("*").alias(temp_name)),
        F.col(key_name) == result_struct.key,
        "left",
    )
    return with_struct_fields(
        joined_df,
        (
            transform_fn(result_struct)
            if transform_fn
            else result_struct.dropFields("key")
        ),
    ).drop(temp_name, key_name)
