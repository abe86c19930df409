"""Upsert sink for streams that update previously written rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchform.operators.top import deduplicate_by_key
from matchform.sources.table import Table


class UpsertTable:
    """A merge-on-read table: micro-batches append changed rows, and reads return the latest revision of each key."""

    def __init__(self, table: Table, keys: Sequence[str]):
        self.table = table
        self._keys = keys

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Append the rows as a new revision, without reading or rewriting existing data."""
        self.table.append(
            df.selectExpr("*", f"{self.table.version() + 1}L AS revision"), batch_name
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().drop("revision")

    def compact(self) -> None:
        """Rewrite the table without superseded rows. Only call this while the stream is stopped."""
        self.table.replace(self._latest())

    def _latest(self) -> DataFrame:
        df = self.table.read()
        return (
            deduplicate_by_key(df, self._keys, ["revision"])
            if len(self.table.folders()) > 1
            else df
        )
