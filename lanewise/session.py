"""SparkSession creation and default job configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied only to keys not already set by the cluster configuration or the command line.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on accounts and heroes rely on adaptive query execution (AQE) to split skewed
    # partitions, even when that adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # At the default size of 4096 rows, a batch of raw payloads can use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Store streaming state on disk in RocksDB instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "lanewise") -> SparkSession:
    """Get or create a SparkSession, applying :data:`DEFAULT_SETTINGS` to any unset keys."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in DEFAULT_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
