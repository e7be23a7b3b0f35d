"""Join the match summary and match archive streams to link team ids to match outcomes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_micros, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from lanewise.functions.numbers import floor_div
from lanewise.functions.times import HOUR, fetch_date
from lanewise.sources.paths import SharedPath
from lanewise.sources.sinks import output_folder
from lanewise.sources.workspace import cached
from lanewise.streaming.day_log import DatePartitionedLog, distinct_values
from lanewise.streaming.runtime import (
    run_available_now,
    for_each_batch,
    stream_table,
    write_batch,
)

# Maximum gap between the fetch times of a summary and an archive record for them to join.
MAX_FETCH_GAP_SECONDS = 6 * HOUR

_FETCH_KEYS = ["match_id", "fetched_at"]
_SUMMARY_FIELDS = ("radiant_team_id", "dire_team_id")
_ARCHIVE_FIELDS = ("radiant_win", "duration")
_PAIRS_SCHEMA = """
    match_id long, summary_fetched_at timestamp, archive_fetched_at timestamp,
    radiant_team_id long, dire_team_id long, radiant_win boolean, duration long, batch long
"""


def stream_summary_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream summaries and the archive into ``summary_outcomes``, joined on match and time."""
    folder = output_folder(spark, output_dir) / "summary_outcomes"
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("match_summaries", "match_archive")
    )
    run_available_now(writer(*streams, folder))
    return (folder / "pairs").read_parquet_or_empty(_PAIRS_SCHEMA).drop("batch")


def writer(
    summaries: DataFrame, matches: DataFrame, folder: SharedPath
) -> DataStreamWriter:
    """Build a writer that appends joined summary and archive records to ``folder/pairs``.

    Every distinct fetch is logged in ``folder/fetches``, and each micro-batch joins its new fetches
    with those from the same and adjacent days. Either stream can therefore be arbitrarily late or
    out of order.
    """
    summary_df = summaries.select(
        *_FETCH_KEYS, *_SUMMARY_FIELDS, lit(True).alias("is_sighting")
    )
    archive_df = matches.select(
        *_FETCH_KEYS, *_ARCHIVE_FIELDS, lit(False).alias("is_sighting")
    )
    combined_df = summary_df.unionByName(archive_df, allowMissingColumns=True)
    fetches_df = combined_df.withColumn("day", fetch_date())
    log = DatePartitionedLog(folder / "fetches", fetches_df.schema)
    dedup_keys = [*_FETCH_KEYS, "is_sighting"]

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = col("batch") == batch_id
        is_earlier = col("batch") < batch_id
        with cached(batch_df.dropDuplicates(dedup_keys)) as deduped_df:
            days = distinct_values(deduped_df)
            unseen_df = deduped_df.join(
                log.read(days).filter(is_earlier), dedup_keys, "left_anti"
            )
            log.append(unseen_df, batch_id)
        window_df = log.read(
            day + timedelta(offset) for day in days for offset in (-1, 0, 1)
        )
        new_df = window_df.filter(is_new)
        pairs_df = _join_fetches(new_df, window_df).unionByName(
            _join_fetches(window_df.filter(is_earlier), new_df)
        )
        write_batch(pairs_df, folder / "pairs", batch_id)

    return for_each_batch(fetches_df, folder, join_batch)


def _join_fetches(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Range-join the summaries in ``left_df`` with the archive records in ``right_df``.

    The join key is the match id and a twelve-hour time bucket; two buckets cover a summary's join
    window. Bucketing avoids skew by spreading a continuously polled match across tasks.
    """
    buckets = array(
        _time_bucket(-MAX_FETCH_GAP_SECONDS), _time_bucket(MAX_FETCH_GAP_SECONDS)
    )
    summary_df = left_df.filter("is_sighting").select(
        "match_id",
        explode(buckets).alias("period"),
        col("fetched_at").alias("summary_fetched_at"),
        *_SUMMARY_FIELDS,
    )
    archive_df = right_df.filter(~col("is_sighting")).select(
        "match_id",
        _time_bucket(0).alias("period"),
        col("fetched_at").alias("archive_fetched_at"),
        *_ARCHIVE_FIELDS,
    )
    gap_micros = F.abs(
        unix_micros("summary_fetched_at") - unix_micros("archive_fetched_at")
    )
    joined_df = summary_df.join(archive_df, ["match_id", "period"]).drop("period")
    return joined_df.filter(gap_micros <= MAX_FETCH_GAP_SECONDS * 10**6)


def _time_bucket(offset_seconds: int) -> Column:
    return floor_div(
        unix_seconds("fetched_at") + offset_seconds, 2 * MAX_FETCH_GAP_SECONDS
    )
