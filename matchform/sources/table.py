"""Versioned output tables with atomic commits.

Spark's overwrite mode clears a folder before writing to it, so a job that fails midway loses the data. Here
every write goes to a new folder and becomes visible only once a small version file references it::

    matches/
      _versions/00000002.json         the schema and folders of the current version
      data-3f.../season_start=2023/   written by the first run
      data-9c.../season_start=2024/   appended by the second

Replaced folders are retained for in-flight readers. Each table supports only one writer at a time.
"""

import json
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.sources import files
from matchform.sources.formats import PARQUET
from matchform.sources.scratch import observe_metrics
from matchform.sources.splits import PartitionSpec

# Files written with the first type can be read as the second, so a column can be widened without a rewrite.
TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}


class VersionLog:
    """Commit log of one output, stored as numbered version files. The highest version is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = f"{path}/_versions"
        self._seen: dict[str, Any] = {}

    def current(self) -> dict[str, Any]:
        """Return the latest committed state, or an empty dict if there are no commits."""
        if not self._seen or files.exists(
            self.spark, self._file(self._seen["version"] + 1)
        ):
            file_names = files.list_names(self.spark, self.folder, "*.json")
            self._seen = (
                json.loads(
                    files.read_text(self.spark, f"{self.folder}/{file_names[-1]}")
                )
                if file_names
                else {}
            )
        return self._seen

    def at(self, version: int) -> dict[str, Any]:
        """Return the state at the given version."""
        return json.loads(files.read_text(self.spark, self._file(version)))

    def publish(self, previous: dict[str, Any], **state: Any) -> None:
        """Commit ``state`` as the next version. Fails if another job has committed since ``previous`` was read."""
        state = {"version": previous.get("version", 0) + 1, **state}
        files.write_text_atomically(
            self.spark, self._file(state["version"]), json.dumps(state)
        )
        self._seen = state

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"


class Table:
    """A versioned Parquet table, optionally partitioned by ``split``.

    Every write takes an optional ``batch`` id. A write that repeats the last committed id is a no-op, which makes
    micro-batch replays idempotent.

    Incoming rows must match the table's schema unless ``evolving`` enables schema evolution. New columns are then
    added by name and missing ones are filled with null. The schema is stored in the version file, so older data files
    are not rewritten and return null for added columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split: PartitionSpec | None = None,
        evolving: bool = False,
    ):
        self._evolving = evolving
        self.spark = spark
        self.path = path.rstrip("/")
        self.split = split
        self._versions = VersionLog(spark, self.path)

    def version(self) -> int:
        """Return the current version, which is the number of writes that have changed the table."""
        return self._versions.current().get("version", 0)

    def last_batch(self) -> str | None:
        """Return the last committed batch id, if any."""
        return self._versions.current().get("batch")

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._versions.current())

    def n_rows(self) -> int | None:
        """Return the row count if the latest commit wrote the entire table, otherwise None."""
        return self._published().get("n_rows")

    def columns(self) -> list[str]:
        """Return the column names."""
        return StructType.fromJson(self._published()["schema"]).names

    def folders(self) -> list[str]:
        """Return the data folders of the current version, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self._published()["folders"]]

    def unused_folders(self) -> list[str]:
        """Return the folders of replaced or uncommitted writes. A retention job may delete them while no job runs."""
        active_folders = set(self._published()["folders"])
        unused = []
        for write_dir in files.list_names(self.spark, self.path, "data-*"):
            unused += [
                folder
                for folder in self._folders_of(write_dir)
                if folder not in active_folders
            ]
        return [f"{self.path}/{folder}" for folder in unused]

    def read(self, from_season: int | None = None) -> DataFrame:
        """Read the current version with its committed schema.

        ``from_season`` prunes the partitions of earlier seasons. It is an optimization, not a row filter: an
        unpartitioned table still returns those rows.
        """
        state = self._published()
        folders = state["folders"]
        if from_season is not None:
            folders = [
                name
                for name in folders
                if self._part_of(name) is None or self._part_of(name) >= from_season
            ]
        return self._load(state, folders)

    def written_since(self, version: int) -> DataFrame:
        """Read the current folders that were added after ``version``."""
        state = self._published()
        return self._load(
            state,
            set(state["folders"]).difference(self._versions.at(version)["folders"]),
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to. ``df`` must have the partition source columns."""
        state = self._published()
        return self._load(state, self._folders_for(state, df))

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the table read back."""
        self._commit(self._versions.current(), df, [], batch)
        return self.read()

    def append(self, df: DataFrame, batch: str | None = None) -> int:
        """Append ``df`` and return the number of rows written. An empty append leaves an existing table unchanged."""
        state = self._versions.current()
        return self._commit(
            state, self._aligned(state, df), state.get("folders", []), batch
        )

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        batch: str | None = None,
    ) -> None:
        """Upsert ``df`` by ``keys``. If ``replacing`` is given, its keys select the stored rows to delete instead.

        Only partitions that may contain a matching row are rewritten, and if the keys include the partition source
        columns, no others are read. The input that supplies the keys is read more than once, so materialize it first.
        """
        state = self._versions.current()
        if not state:
            self.append(df, batch)
            return
        matched_df = delete_keys_df = (df if replacing is None else replacing).select(
            *keys
        )
        if not self.split or not set(self.split.columns) <= set(keys):
            matched_df = self.read().join(delete_keys_df, list(keys), "left_semi")
        affected_folders = self._folders_for(state, matched_df)
        unmatched_df = self._load(state, affected_folders).join(
            delete_keys_df, list(keys), "left_anti"
        )
        retained_folders = [
            name for name in state["folders"] if name not in affected_folders
        ]
        self._commit(
            state,
            unmatched_df.unionByName(
                self._aligned(state, df), allowMissingColumns=True
            ),
            retained_folders,
            batch,
        )

    def _published(self) -> dict[str, Any]:
        state = self._versions.current()
        if not state:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return state

    def _folders_of(self, write_dir: str) -> list[str]:
        """Return the partition folders under ``write_dir``, or ``write_dir`` itself if it has none."""
        return [
            f"{write_dir}/{partition}"
            for partition in files.list_names(
                self.spark, f"{self.path}/{write_dir}", "*=*"
            )
        ] or [write_dir]

    def _folders_for(self, state: dict[str, Any], df: DataFrame) -> set[str]:
        """Return the folders that may contain rows of ``df``. A null partition value on either side matches all."""
        partition_expr = self.split.expression if self.split else "NULL"
        partitions = {
            row[0] for row in df.selectExpr(partition_expr).distinct().collect()
        }
        candidates = partitions and partitions | {None}
        return {
            name
            for name in state["folders"]
            if None in partitions or self._part_of(name) in candidates
        }

    def _part_of(self, folder: str) -> int | None:
        """Return a folder's partition value, or None if it is null or the folder was not written with this spec."""
        value = folder.partition(f"/{self.split.name}=")[2] if self.split else ""
        return int(value) if value.lstrip("-").isdigit() else None

    def _load(self, state: dict[str, Any], folders: Collection[str]) -> DataFrame:
        reader = PARQUET.reader(self.spark).schema(StructType.fromJson(state["schema"]))
        return reader.load([f"{self.path}/{folder}" for folder in sorted(folders)])

    def _aligned(self, state: dict[str, Any], df: DataFrame) -> DataFrame:
        """Validate ``df`` against the table's schema and return it in the table's column order."""
        if not state:
            return df
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(state["schema"])
        }
        if df.dtypes == list(expected_types.items()):
            return df
        if not (
            _can_evolve_schema(expected_types, df)
            if self._evolving
            else dict(df.dtypes) == expected_types
        ):
            raise ValueError(
                f"{self.path} holds {expected_types}, which does not match {dict(df.dtypes)}"
            )
        return self._load(state, []).limit(0).unionByName(df, allowMissingColumns=True)

    def _commit(
        self,
        state: dict[str, Any],
        df: DataFrame,
        retained_folders: list[str],
        batch: str | None,
    ) -> int:
        """Write ``df`` to a new folder, commit it with ``retained_folders``, and return the number of rows written."""
        if batch and state.get("batch") == batch:
            return 0
        target = files.ManagedFolder(self.spark, self.path, "data")
        partition_columns = (
            {self.split.name: F.expr(self.split.expression)} if self.split else {}
        )
        observed_df, observation = observe_metrics(
            df.withColumns(partition_columns), n_rows="count(*)"
        )
        PARQUET.writer(observed_df).partitionBy(*partition_columns).mode("append").save(
            target.path
        )
        n_rows = observation.get["n_rows"]
        if not n_rows:
            target.remove()
        folders = retained_folders + (self._folders_of(target.name) if n_rows else [])
        if folders != state.get("folders"):
            metadata = {
                "batch": batch or state.get("batch"),
                "n_rows": None if retained_folders else n_rows,
            }
            self._versions.publish(
                state, folders=folders, schema=df.schema.jsonValue(), **metadata
            )
        return n_rows


def _can_evolve_schema(stored_types: dict[str, str], df: DataFrame) -> bool:
    """Return whether each shared column (matched case-insensitively) has equal types or one widens to the other."""
    types_by_name = {name.lower(): dtype for name, dtype in stored_types.items()}
    type_pairs = (
        (types_by_name.get(name.lower(), dtype), dtype) for name, dtype in df.dtypes
    )
    return all(
        old == new or {(old, new), (new, old)} & TYPE_WIDENINGS
        for old, new in type_pairs
    )
