"""Stage intermediate tables of the corpus jobs in the shared checkpoint folder."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from matchform.sources import scratch
from matchform.sources.formats import PARQUET
from matchform.sources.scratch import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP = scratch.SHUFFLE_CLEANUP_KEY
_freeing_shuffles = scratch.freeing_shuffles


def stage(rows: DataFrame) -> DataFrame:
    """Write the rows and return the stored copy, which survives executor loss. Spark then frees the upstream shuffles.

    Stage an aggregate before joining it back to its source: both join sides are then plain shuffles, which is the
    only plan shape in which adaptive query execution splits a skewed key across several tasks.
    """
    return _written(rows, create_scratch_folder(rows.sparkSession))


def staged(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to stage its result and then delete the intermediate tables it staged."""

    @wraps(transform)
    def wrapper(rows: DataFrame, *args: object) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        with scratch_scope():
            return _written(transform(rows, *args), folder)

    return wrapper


def _written(rows: DataFrame, folder: str) -> DataFrame:
    with _freeing_shuffles(rows.sparkSession):
        PARQUET.writer(rows).mode("append").save(folder)
    return PARQUET.reader(rows.sparkSession).schema(rows.schema).load(folder)
