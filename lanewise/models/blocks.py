"""Cache training data on executors as compact NumPy blocks for iterative model fitting."""

import math
import pickle
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A packed row takes tens of bytes.
MAX_PACKED_ROWS_PER_TASK = 2_000_000


def packed(
    rows: DataFrame, n_rows: int, pack: Callable[[Iterator[pa.RecordBatch]], Iterator]
) -> AbstractContextManager[RDD]:
    """Convert all ``n_rows`` rows to blocks by applying ``pack`` to each partition's batches.

    Blocks are evenly repartitioned and cached until the context exits. Lost blocks are recomputed.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pack(batches):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    repartitioned = rows.mapInArrow(serialize_blocks, "block binary").repartition(
        _task_count(rows, n_rows)
    )
    return _kept(repartitioned.rdd.map(lambda row: pickle.loads(row.block)))


def repartition_into_blocks(
    rows: DataFrame,
    n_rows: int,
    partitioner: Callable[[Iterator[pa.RecordBatch], int], Iterator[tuple]],
    pack: Callable[[Iterator], Iterator],
) -> AbstractContextManager[RDD]:
    """Like :func:`packed`, but shuffle first so that blocks contain rows from across the table.

    ``partitioner`` takes the batches and the partition count and yields ``(partition_id, chunk)``
    pairs. Each output partition then builds its blocks by calling ``pack`` on its chunks.
    """
    n_partitions = _task_count(rows, n_rows)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for partition_id, chunk in partitioner(batches, n_partitions):
            yield pa.record_batch(
                {"task": [partition_id], "piece": [pickle.dumps(chunk)]}
            )

    chunks = rows.mapInArrow(partition_batches, "task long, piece binary")
    repartitioned = chunks.repartitionById(n_partitions, col("task").cast("int"))
    return _kept(
        repartitioned.rdd.map(lambda row: pickle.loads(row.piece)).mapPartitions(pack)
    )


def _task_count(rows: DataFrame, n_rows: int) -> int:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(n_rows / (cores * MAX_PACKED_ROWS_PER_TASK))


@contextmanager
def _kept(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast ``values`` to the smallest lossless integer dtype, or return them unchanged."""
    with np.errstate(invalid="ignore"):
        for dtype in (np.int8, np.int16, np.int32):
            downcast = values.astype(dtype)
            if np.array_equal(downcast, values):
                return downcast
    return values
