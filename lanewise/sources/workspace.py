"""Intermediate results that survive the loss of an executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.sources.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000


class ScratchFolder(SharedPath):
    """A temporary directory on shared storage, deleted recursively when its ``with`` block ends."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, new_folder(spark, "scratch"))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.delete(self._path, True)


def new_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Return a unique path in the cluster's shared directory."""
    return (
        SharedPath(spark, _shared_folder(spark))
        / f"lanewise-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, truncating their lineage."""
    return _write_scratch(rows).read_parquet(rows.schema)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partitioning and order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def reuse_shuffle(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as a DataFrame whose consumers share shuffle files, without storing a copy.

    Each consumer recomputes only the work after the last shuffle. Lost files are recomputed.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def split_by(rows: DataFrame, column: str) -> dict[str, DataFrame]:
    """Split ``rows`` by ``column`` in one pass. Keys are its values as strings, in sorted order."""
    folder = _write_scratch(rows, partition_by=column)
    schema = rows.drop(column).schema
    return {
        value: (folder / f"{column}={value}").read_parquet(schema)
        for value in folder.partition_values(column)
    }


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark would estimate the size of an aggregate from its input and needlessly shuffle the large
    side of the join. Above ``max_rows`` the join does shuffle, and adaptive execution handles skew.
    """
    materialized = materialize(lookup)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a model's parameters, that needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _write_scratch(rows: DataFrame, partition_by: str | None = None) -> SharedPath:
    """Write ``rows`` to a new temporary directory that is deleted when the application exits."""
    folder = new_folder(rows.sparkSession, "scratch")
    rows.write.parquet(str(folder), "errorifexists", partition_by)
    folder.expire_at_exit()
    return folder


def _shared_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lanewise-"))
    return sc.getCheckpointDir()
