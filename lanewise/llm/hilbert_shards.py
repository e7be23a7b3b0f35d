"""Shard rows along a Hilbert curve over their metadata columns, using only SQL functions.

The curve clusters rows that are close in every dimension. Each shard therefore covers a narrow
range of each dimension, and a filter on any of them can skip most files. A lexicographic sort only
enables data skipping on its leading column.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    count,
    expr,
    grouping,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from lanewise.functions.lists import array_literal
from lanewise.llm.carrying import quote_columns
from lanewise.llm.staging import Store, store, temporary_store
from lanewise.sources.paths import SharedPath

BITS_PER_DIMENSION = 8

_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")
# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_INDEX_BITS = 33


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard`` and consecutive ``slot`` in that shard.

    Each of the ``dimensions``, of any orderable type, is split at its exact quantiles into
    ``2 ** bits`` buckets. Rows are sorted by the Hilbert index of their buckets, then by
    ``tie_breakers``, and split into shards whose row counts differ by at most one. The tie breakers
    also spread a hot cell across tasks and shards.

    Nulls sort first in dimensions and tie breakers. Duplicate rows get adjacent slots. Existing
    columns with the three output names are replaced, and empty input returns no rows.
    """
    if n_shards < 1 or not 1 <= bits <= 12 or not 1 <= len(dimensions) * bits <= 63:
        raise ValueError(
            "needs a shard, a dimension, 1 to 12 bits for each and at most 63 in all"
        )
    buckets = [
        _bucketize(
            df[name], lit(boundaries).cast(ArrayType(df.schema[name].dataType)), bits
        )
        for name, boundaries in zip(
            dimensions, _quantiles(df, dimensions, 1 << bits), strict=True
        )
    ]
    bucketed = df.select(
        struct(*quote_columns(df.drop(*_OUTPUT_COLUMNS).columns)).alias("row"),
        struct(*tie_breakers).alias("ties"),
        *[bucket.alias(f"x{axis}") for axis, bucket in enumerate(buckets)],
    )
    indexed = with_hilbert_index(
        bucketed, [f"x{axis}" for axis in range(len(buckets))], bits
    )
    ordered, n_rows = _range_partition_with_offsets(
        indexed, ["curve_index", "ties"], lit(1), store
    )
    ranked = ordered.withColumn("rank", col("before_slice") + col("place"))
    sharded = ranked.withColumn(
        "shard", expr(f"rank * {n_shards} div {max(n_rows, 1)}")
    )
    slot = expr(f"rank - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return sharded.select(
        "row.*", "curve_index", col("shard").cast("int"), slot.alias("slot")
    )


def write_shards(
    sharded: DataFrame, dimensions: Sequence[str], output_dir: SharedPath
) -> DataFrame:
    """Write the result of :func:`assign_hilbert_shards` to a new directory.

    The output is partitioned by shard and sorted by slot. Returns each shard's ``n_rows`` and the
    ``min_`` and ``max_`` statistics of each dimension, for use in pruning.
    """
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        str(output_dir), partitionBy="shard"
    )
    min_max_stats = [
        agg_fn(name).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    ]
    written = output_dir.read_parquet(sharded.schema)
    return written.groupBy("shard").agg(count("*").alias("n_rows"), *min_max_stats)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the ``axes`` columns, integers of ``bits`` bits each, with their ``curve_index``.

    Uses Skilling's transform (2004). From the coarsest level down, the lower bits are inverted or
    swapped to follow the curve's orientation. Interleaving them then gives the index in Gray code.
    """
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = f"getbit({axis}, {level}) = 1"
            swap_mask = f"({first_axis} ^ {axis}) & {low_mask}"
            transformed = {
                axis: expr(f"{axis} ^ if({is_bit_set}, 0, {swap_mask})"),
                first_axis: expr(
                    f"{first_axis} ^ if({is_bit_set}, {low_mask}, {swap_mask})"
                ),
            }
            df = df.withColumns(transformed)
    bit_exprs = [
        f"bigint(getbit({axis}, {level}))"
        for level in range(bits)
        for axis in axes[::-1]
    ]
    gray_code = " | ".join(
        f"shiftleft({bit_expr}, {position})"
        for position, bit_expr in enumerate(bit_exprs)
    )
    df = df.withColumn("curve_index", expr(gray_code)).drop(*axes)
    for step in range((len(bit_exprs) - 1).bit_length()):
        prefix_xor = col("curve_index").bitwiseXOR(shiftright("curve_index", 1 << step))
        df = df.withColumn("curve_index", prefix_xor)
    return df


def _quantiles(df: DataFrame, dimensions: Sequence[str], n_buckets: int) -> list[list]:
    """Return the lower bounds of ``n_buckets`` equal-frequency buckets for each dimension."""
    value_cols = [f"value{axis}" for axis in range(len(dimensions))]
    grouped = (
        df.select(*dimensions)
        .toDF(*value_cols)
        .groupingSets([[c] for c in value_cols], *value_cols)
    )
    axis = array_position(array(*map(grouping, value_cols)), 0) - 1
    counts = grouped.agg(axis.alias("axis"), count("*").alias("n"))
    with temporary_store(df.sparkSession) as store_temp:
        ordered, total = _range_partition_with_offsets(
            counts, ["axis", *value_cols], col("n"), store_temp
        )
        n_rows = max(total // len(value_cols), 1)
        partition_cumsum = F.sum("n").over(Window.partitionBy("slice").orderBy("place"))
        cumulative_count = col("before_slice") + partition_cumsum - col("axis") * n_rows
        first_bucket, end_bucket = (
            expr(f"(({rank}) * {n_buckets} + {n_rows - 1}) div {n_rows}")
            for rank in ("reached - n", "reached")
        )
        bucket_ranges = ordered.withColumn("reached", cumulative_count).withColumns(
            {"first": first_bucket, "end": end_bucket}
        )
        boundaries = [[None] * n_buckets for _ in value_cols]
        for row in bucket_ranges.filter(col("first") < col("end")).collect():
            boundaries[row.axis][row.first : row.end] = [row[value_cols[row.axis]]] * (
                row.end - row.first
            )
        return boundaries


def _bucketize(value: Column, boundaries: Column, bits: int) -> Column:
    """Binary search for the last bucket whose lower bound is at most ``value``."""

    def search_step(bucket: Column, step: Column) -> Column:
        boundary = boundaries[bucket + step]
        return when(boundary.isNull() | (boundary <= value), bucket + step).otherwise(
            bucket
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(bits))]), lit(0), search_step
    )


def _range_partition_with_offsets(
    df: DataFrame, sort_cols: list[str], weight: Column, store: Store
) -> tuple[DataFrame, int]:
    """Range-partition and sort the rows, and return them with their total ``weight``.

    Adds the partition id (``slice``), the row index within it (``place``) and the total weight of
    earlier partitions (``before_slice``). Only one sum per partition is collected to the driver.
    """
    ordered = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed = store(
        ordered.withColumn("id", monotonically_increasing_id())
    ).withColumns(
        {
            "slice": shiftright("id", _ROW_INDEX_BITS),
            "place": col("id") % (1 << _ROW_INDEX_BITS),
        }
    )
    weights = dict(indexed.groupBy("slice").agg(F.sum(weight)).collect())
    ordered_weights = (
        weights.get(partition_id, 0)
        for partition_id in range(max(weights, default=0) + 1)
    )
    offsets = list(accumulate(ordered_weights, initial=0))
    partition_offset = array_literal(offsets, "array<long>")[col("slice").cast("int")]
    return indexed.withColumn("before_slice", partition_offset), offsets[-1]
