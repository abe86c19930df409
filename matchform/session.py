"""Spark session setup with the recommended settings for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# The JVM does not JIT-compile methods larger than this, and whole-stage codegen over 60 columns exceeds it.
JIT_METHOD_BYTES = "8000"

RECOMMENDED_SETTINGS = {
    HUGE_METHOD_LIMIT_KEY: JIT_METHOD_BYTES,
    # Whole-stage codegen for a 60-column scan takes longer to compile than most stages take to run.
    "spark.sql.codegen.maxFields": "40",
    # Streaming queries keep state for every match or delivery, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Makes Spark delete tree-training checkpoints once they are no longer referenced.
CLEAN_CHECKPOINTS_KEY = "spark.cleaner.referenceTracking.cleanCheckpoints"


def create_session(app_name: str = "matchform") -> SparkSession:
    """Get or create a session, applying the recommended settings that ``spark-submit`` did not set."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(CLEAN_CHECKPOINTS_KEY, "true")
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def configure_for_wide_tables(spark: SparkSession) -> None:
    """Limit whole-stage codegen to methods the JVM can JIT-compile, unless the session already sets a limit."""
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, JIT_METHOD_BYTES)
