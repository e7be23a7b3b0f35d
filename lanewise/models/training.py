"""Training data preparation and concurrent fitting for iterative algorithms."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from lanewise.sources.workspace import checkpoint_rows

# Scheduling overhead dominates smaller tasks. Larger ones cause executor memory pressure once
# MLlib expands their sparse vectors to dense blocks.
MIN_ROWS_PER_TASK = 4_000
MAX_ROWS_PER_TASK = 250_000
SMALL_SET_TASKS = 8
CONCURRENT_FITS = 4
SAMPLING_SEED = 99

Setting = TypeVar("Setting")
Result = TypeVar("Result")


def prepare_training_set(examples: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Repartition labelled examples evenly and checkpoint them to shared storage.

    A retried task then reads the same rows in the same order, which seeded samplers and cached
    per-row state both rely on. Inputs larger than ``max_rows`` are downsampled to roughly that
    size by hashing ``match_id``, so each match is kept or dropped as a whole.
    """
    n_rows = examples.count()
    if max_rows is not None and n_rows > max_rows:
        hash_bucket = pmod(xxhash64(lit(SAMPLING_SEED), "match_id"), lit(n_rows))
        examples = examples.filter(hash_bucket < max_rows)
        n_rows = max_rows
    min_partitions = min(n_rows // MIN_ROWS_PER_TASK, SMALL_SET_TASKS)
    n_partitions = max(min_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)
    return checkpoint_rows(
        examples.repartition(n_partitions).sortWithinPartitions("match_id", "label")
    )


def fit_concurrently(
    spark: SparkSession, fit: Callable[[Setting], Result], settings: Iterable[Setting]
) -> list[Result]:
    """Call ``fit`` for each setting in a thread pool, so one fit can run while another waits."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), setting)
            for setting in settings
        ]
        return [future.result() for future in futures]
