"""Count matches started per server cluster and hour, from a stream with duplicate and late rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from lanewise.functions.numbers import floor_to
from lanewise.functions.times import DAY, HOUR, start_date
from lanewise.sources.paths import SharedPath
from lanewise.sources.sinks import output_folder, replace_partitions
from lanewise.sources.workspace import cached
from lanewise.streaming.day_log import DatePartitionedLog, distinct_values
from lanewise.streaming.runtime import (
    run_available_now,
    for_each_batch,
    stream_table,
    write_batch,
)

# Rows fetched longer than this after the match started are excluded from all aggregates.
MAX_LATENESS = DAY

_HOURLY_KEYS = ("day", "cluster", "hour_start")
_HOURLY_SCHEMA = "cluster long, hour_start long, n_matches long, longest_duration long, start_date date"


def stream_hourly_cluster_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the archive into ``cluster_load``: hourly distinct match count and max duration."""
    folder = output_folder(spark, output_dir) / "cluster_load"
    run_available_now(writer(stream_table(spark, data_dir, "match_archive"), folder))
    return (folder / "hours").read_parquet_or_empty(_HOURLY_SCHEMA).drop("start_date")


def writer(matches: DataFrame, folder: SharedPath) -> DataStreamWriter:
    """Build a writer that updates ``folder/hours`` and routes late rows to ``folder/too_late``.

    Lateness is computed from each row's own start and fetch times. A watermark depends on other
    rows, so one bad timestamp could drop valid rows, and it would delay the most recent hours.
    Instead, each batch deduplicates its matches against the ``sightings`` log for the same hours,
    appends its hourly deltas to ``gains``, and re-aggregates the deltas for the affected days.
    """
    is_too_late = col("fetched_at") > timestamp_seconds(
        col("start_time") + MAX_LATENESS
    )
    hour_start = floor_to(col("start_time"), HOUR).alias("hour_start")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(is_too_late), folder / "too_late", batch_id)
        batch_matches = (
            batch.filter(~is_too_late & col("cluster").isNotNull())
            .groupBy(start_date().alias("day"), "cluster", hour_start, "match_id")
            .agg(F.max("duration").alias("longest_duration"))
        )
        with cached(batch_matches):
            hourly_load = _aggregate_by_hour(
                _log_and_read_deltas(batch_matches, folder, batch_id)
            )
        partitioned = hourly_load.withColumnRenamed("day", "start_date").repartition(
            "start_date"
        )
        replace_partitions(partitioned, folder / "hours", "start_date")

    headers = matches.select(
        "match_id", "fetched_at", "start_time", "cluster", "duration"
    )
    return for_each_batch(headers, folder, process_batch)


def _log_and_read_deltas(
    batch_matches: DataFrame, folder: SharedPath, batch_id: int
) -> DataFrame:
    """Log a batch's new matches and hourly deltas, then return all deltas for the affected days."""
    join_keys = [*_HOURLY_KEYS, "match_id"]
    days = distinct_values(batch_matches)
    match_log = DatePartitionedLog(
        folder / "sightings", batch_matches.select(join_keys).schema
    )
    in_batch_hours = col("hour_start").isin(
        distinct_values(batch_matches, "hour_start")
    )
    seen_matches = match_log.read(days).filter(
        in_batch_hours & (col("batch") < batch_id)
    )
    is_new = col("batch").isNull()
    joined = batch_matches.join(seen_matches, join_keys, "left")
    deltas = _aggregate_by_hour(joined.withColumn("n_matches", is_new.cast("long")))
    hourly_delta_log = DatePartitionedLog(folder / "gains", deltas.schema)
    hourly_delta_log.append(deltas, batch_id)
    match_log.append(
        joined.filter(is_new).select(join_keys), batch_id, order=["hour_start"]
    )
    return hourly_delta_log.read(days)


def _aggregate_by_hour(df: DataFrame) -> DataFrame:
    return df.groupBy(*_HOURLY_KEYS).agg(
        F.sum("n_matches").alias("n_matches"),
        F.max("longest_duration").alias("longest_duration"),
    )
