"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.sources.files import ManagedFolder
from matchform.sources.formats import PARQUET

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# For arrays that are read many times. Serialized storage levels would have to decompress them on every pass.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Per-session stack of the shuffle cleanup setting as it was when each active write began, oldest first.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = Lock()

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = _create_app_scoped_folder(spark, tempfile.gettempdir())
    if not checkpoint_dir:
        sc.setCheckpointDir(_create_app_scoped_folder(spark, folder))
    return folder


def _create_app_scoped_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "matchform")
    folder.remove_at_exit()
    return folder.path


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    stack = _cleanup_stack.get()
    if stack is None:
        return _create_app_scoped_folder(spark, shared_folder(spark))
    folder = ManagedFolder(spark, shared_folder(spark), "matchform")
    stack.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Long-running jobs need this to free disk space."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session. If writes overlap, the last to exit restores the original value."""
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


@contextmanager
def freeing_disk(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action, and the scratch folders created inside the block on exit."""
    with freeing_shuffles(spark), scratch_scope():
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, computing it once and truncating its lineage."""
    folder = create_scratch_folder(df.sparkSession)
    PARQUET.writer(df).mode("append").save(folder)
    return PARQUET.reader(df.sparkSession).schema(df.schema).load(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Unlike ``materialize``, this preserves partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def observe_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the aggregates during the next action, without an extra pass."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return df.observe(observation, *metrics), observation


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and return it with the aggregates observed during the write."""
    df, observation = observe_metrics(df, **aggregates)
    return materialize(df), observation.get


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as model coefficients. ``columns`` is a DDL schema."""
    schema = StructType.fromDDL(columns)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)
