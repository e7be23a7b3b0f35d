"""Materialize intermediate tables in shared storage so that they survive executor loss.

A step's shuffle files are released as soon as its table is written, so peak disk usage depends on
the largest step rather than the sum of all steps.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lanewise.session import settings
from lanewise.sources.paths import SharedPath
from lanewise.sources.workspace import ScratchFolder, new_folder

Store = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_ROWS = 250_000

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed partitions in every join, even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# One row can hold megabytes, so row groups are small and their size is checked from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table that is retained until the application exits."""
    folder = new_folder(rows.sparkSession, "scratch")
    materialized = _materialize_parquet(rows, folder)
    folder.expire_at_exit()
    return materialized


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`store` whose tables are deleted when the context exits."""
    step_ids = itertools.count()
    with ScratchFolder(spark) as folder:
        yield lambda rows: _materialize_parquet(rows, folder / f"step-{next(step_ids)}")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is within the limit."""
    n_rows = df.count()
    if n_rows == 0:
        # The limit lets the optimizer see that there is nothing to join.
        return df.limit(0)
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def _materialize_parquet(rows: DataFrame, folder: SharedPath) -> DataFrame:
    with settings(rows.sparkSession, _STEP_SETTINGS):
        rows.write.options(**_PARQUET_OPTIONS).parquet(str(folder), "errorifexists")
    return folder.read_parquet(rows.schema)
