"""Helpers for running reference SQL queries and comparing tables."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.plans.definitions import load_definition


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition to get its expected result."""
    return run_sql(load_definition(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order. NaN and null are distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written by a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def session_settings(spark, settings: dict):
    """Set Spark session configs for the duration of a ``with`` block, and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
