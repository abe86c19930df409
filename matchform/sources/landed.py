"""Batch and streaming readers for landed input tables with explicit schemas."""

import re
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchform.functions.numeric import nullify_non_finite
from matchform.schema import CSV_LINE_SCHEMA, FEED_SCHEMA, FIXTURE_SCHEMA, MATCH_SCHEMA
from matchform.sources import files

# Caps the micro-batch size when processing a backlog, which limits how much a restart has to reprocess.
BYTES_PER_BATCH = 2**40


class LandedTable(NamedTuple):
    """A Parquet file or directory at ``<data_dir>/<name>.parquet``."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path."""
        return f"{data_dir}/{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return files.exists(spark, self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table, replacing NaN and infinities with null so downstream steps need not handle them."""
        self._require(spark, data_dir)
        return nullify_non_finite(
            spark.read.schema(self.schema).parquet(self.path(data_dir))
        )

    def read_as_landed(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw rows, with the declared columns followed by any extra columns in the merged file schema."""
        self._require(spark, data_dir)
        merged_schema = (
            spark.read.option("mergeSchema", True).parquet(self.path(data_dir)).schema
        )
        extra_fields = [
            field
            for field in merged_schema
            if field.name.lower() not in self.schema.names
        ]
        return spark.read.schema(StructType([*self.schema, *extra_fields])).parquet(
            self.path(data_dir)
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the same rows as ``read``, processing files in arrival order."""
        self._require(spark, data_dir)
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # The streaming file source accepts a single file only if its path is a glob pattern.
        return nullify_non_finite(reader.parquet(f"{data_dir}/{{{self.name}.parquet}}"))

    def _require(self, spark: SparkSession, data_dir: str) -> None:
        if not self.exists(spark, data_dir):
            raise FileNotFoundError(f"Nothing has landed at {self.path(data_dir)}")


def read_landed_files(spark: SparkSession, uris: Iterable[str]) -> DataFrame:
    """Read landed files by their ``input_file_name`` URIs, merging their schemas."""
    # The reader expects decoded paths and treats them as globs, so unquote the URIs and escape glob characters.
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in sorted(uris)]
    return spark.read.option("mergeSchema", True).parquet(*paths)


MATCH_FEED = LandedTable("match_feed", FEED_SCHEMA)
STORED_MATCHES = LandedTable("stored_matches", MATCH_SCHEMA)
FIXTURES = LandedTable("fixtures", FIXTURE_SCHEMA)
MATCH_CSV_LINES = LandedTable("match_csv_lines", CSV_LINE_SCHEMA)
