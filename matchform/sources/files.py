"""Helpers for small files and folders on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of entries that match a glob pattern, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, content: str) -> None:
    """Create a file atomically by renaming a temporary file. Fails if the path already exists."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    write_text(spark, temp_path, content)
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Fails if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"{target} was written by another job")


class ManagedFolder:
    """A newly created, uniquely named folder. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self, subfolder: str | None = None) -> None:
        """Recursively delete the folder, or only the given subfolder."""
        self._system.delete(
            self._location.suffix(f"/{subfolder}") if subfolder else self._location,
            True,
        )

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._system.deleteOnExit(self._location)
