"""Writer and reader pairs for the supported output file formats."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from matchform.functions import sql

# Multiline CSV files are not splittable, so cap the number of rows per file.
CSV_ROWS_PER_FILE = 500_000

# On tables that are mostly doubles, this is about as fast as Spark's default codec and the output is an eighth smaller.
_MEASURE_CODEC = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class FileFormat(NamedTuple):
    """A writer and reader configured to round-trip a DataFrame without loss."""

    writer: Callable[[DataFrame], DataFrameWriter]
    reader: Callable[[SparkSession], DataFrameReader]


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    # Dictionary-encode only string columns. Numeric measures rarely repeat, so encoding them just slows the write.
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    codec_options = (
        _MEASURE_CODEC
        if 2 * sum(dtype == "double" for _, dtype in rows.dtypes) > len(rows.columns)
        else {}
    )
    return (
        rows.write.format("parquet")
        .option("parquet.enable.dictionary", False)
        .options(**dictionary_options, **codec_options)
    )


def _parquet_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("parquet")


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    # Casting timestamps to strings writes fractional seconds only when they are nonzero.
    columns = [
        (sql.quoted(name), dtype == "timestamp_ntz") for name, dtype in rows.dtypes
    ]
    formatted_df = rows.selectExpr(
        *(
            f"CAST({name} AS STRING) AS {name}" if is_timestamp else name
            for name, is_timestamp in columns
        )
    )
    return formatted_df.write.format("csv").options(
        **_CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Use a nullValue that never occurs in the data, so an empty field reads as null while "" stays an empty string.
    return spark.read.format("csv").options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
    )


PARQUET = FileFormat(_parquet_writer, _parquet_reader)
CSV = FileFormat(_csv_writer, _csv_reader)
