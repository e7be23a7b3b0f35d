"""Helpers for reading stored tables as streams and running queries on the available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lanewise.schemas import TABLES
from lanewise.session import settings
from lanewise.sources.paths import SharedPath
from lanewise.sources.tables import table_path

# Approximate input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 1024**2


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table as a file stream, in file arrival order."""
    path = table_path(spark, data_dir, name)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    if path.is_file():
        # The file source needs a directory, so select a single-file table from its parent by glob.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(str(data_dir))
    return reader.parquet(str(path))


def for_each_batch(
    stream_df: DataFrame, folder: SharedPath, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``handler``, which must be idempotent."""
    return checkpointed_writer(stream_df, folder).foreachBatch(handler)


def checkpointed_writer(stream_df: DataFrame, folder: SharedPath) -> DataStreamWriter:
    """Build a writer that checkpoints its progress and state under ``folder``."""
    return stream_df.writeStream.option(
        "checkpointLocation", str(folder / "checkpoint")
    )


def write_batch(df: DataFrame, table_dir: SharedPath, batch_id: int) -> DataFrame:
    """Write ``df`` to its ``batch`` partition of a table and return the written rows.

    The write is idempotent: a replayed batch overwrites its own partition.
    """
    return (table_dir / f"batch={batch_id}").replace_parquet(df)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_available_now_stateful(
    writer: DataStreamWriter, spark: SparkSession, n_partitions: int
) -> None:
    """Like :func:`run_available_now`, but start a new query with ``n_partitions`` state partitions.

    Adaptive query execution cannot coalesce state partitions, and each one writes files in every
    micro-batch, so a shuffle partition count tuned for batch jobs is far too high.
    """
    with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
