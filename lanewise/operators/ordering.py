"""Order-dependent operators that avoid sorting an entire group in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, spark_partition_id

from lanewise.sources.workspace import broadcast_if_small, materialize

_BAND_BITS = 16


def top_k(
    df: DataFrame, keys: list[str], order: list[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their one-based rank in ``place``.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most ``k``
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def running_total(
    df: DataFrame, keys: list[str], order_col: str, value_col: str
) -> DataFrame:
    """Add each group's inclusive cumulative sum (``running``) and ``total`` of ``value_col``.

    ``order_col`` must be an integer that is unique within its group, and keys must be non-null.
    Rows are summed within bands of 65,536 positions, then offset by the sum of the preceding bands.
    """
    banded = df.withColumn("band", shiftright(order_col, _BAND_BITS))
    key_window = Window.partitionBy(*keys)
    band_totals = banded.groupBy(*keys, "band").agg(F.sum(value_col).alias("in_band"))
    offsets = band_totals.select(
        *keys,
        "band",
        (F.sum("in_band").over(key_window.orderBy("band")) - col("in_band")).alias(
            "before"
        ),
        F.sum("in_band").over(key_window).alias("total"),
    )
    band_cumsum = F.sum(value_col).over(
        Window.partitionBy(*keys, "band").orderBy(order_col)
    )
    joined = banded.join(offsets, [*keys, "band"])
    return joined.withColumn("running", col("before") + band_cumsum).drop(
        "band", "before"
    )


def with_range_slices(df: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """Range-partition by ``key`` and ``order``, and add the partition id as ``slice``.

    Most keys fall in one slice; a hot key spans many, numbered in sort order. Range boundaries are
    sampled, so materialize the result before reusing it.
    """
    return df.repartitionByRange(key, *order).withColumn("slice", spark_partition_id())


def with_row_numbers(df: DataFrame, key: str, order: list[Column | str]) -> DataFrame:
    """Add each row's zero-based ``row_no`` within its key, and that key's ``n_rows``."""
    sliced = materialize(with_range_slices(df, key, order))
    key_window = Window.partitionBy(key)
    slice_counts = sliced.groupBy(key, "slice").count()
    offsets = slice_counts.select(
        key,
        "slice",
        (F.sum("count").over(key_window.orderBy("slice")) - col("count")).alias(
            "before"
        ),
        F.sum("count").over(key_window).alias("n_rows"),
    )
    slice_row_no = F.row_number().over(Window.partitionBy(key, "slice").orderBy(*order))
    joined = sliced.join(offsets, [key, "slice"])
    return joined.withColumn("row_no", col("before") + slice_row_no - 1).drop(
        "slice", "before"
    )


def running_sums(
    sliced: DataFrame,
    keys: list[str],
    order: list[str],
    *,
    onto: DataFrame,
    **exprs: Column
) -> DataFrame:
    """Add a per-key cumulative sum of each of ``exprs`` to ``onto``.

    ``sliced`` holds the same rows, materialized from :func:`with_range_slices` on the first of
    ``keys``. Only the few keys that span multiple slices need an offset, so ``sliced`` may omit any
    key that has a single slice in ``onto``.
    """
    totals = sliced.groupBy(*keys, "slice").agg(
        *[F.sum(v).alias(n) for n, v in exprs.items()]
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *keys, "slice", *[F.sum(name).over(preceding).alias(name) for name in exprs]
    ).dropna(subset=list(exprs))
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    joined = onto.join(broadcast_if_small(offsets), [*keys, "slice"], "left")
    return joined.withColumns(
        {
            name: coalesce(name, lit(0)) + F.sum(expr).over(slice_window)
            for name, expr in exprs.items()
        }
    )
