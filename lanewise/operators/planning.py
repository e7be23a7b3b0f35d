"""Workarounds for cases where Spark's default query plan is inefficient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns through a generator, which blocks predicate pushdown.

    A regular column expression is inlined into every filter on it, including inferred filters.
    """
    record = struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select("*", inline(array(record)))


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if there are too few input files to keep them busy.

    Use this before work that costs much more per row than a shuffle. Rows repartitioned by ``keys``
    can be grouped by them without another shuffle.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # Count in the JVM: ``df.inputFiles()`` could fetch a million file names one at a time.
    n_files = len(df._jdf.inputFiles())
    return df.repartition(parallelism, *keys) if 0 < n_files < parallelism / 2 else df
