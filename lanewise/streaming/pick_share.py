"""Streaming aggregation of pick share and wins per hero."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter

from lanewise.functions.players import explode_players, has_won
from lanewise.operators.heroes import with_pick_shares
from lanewise.sources.paths import SharedPath
from lanewise.sources.sinks import output_folder
from lanewise.sources.tables import read_table
from lanewise.streaming.runtime import (
    run_available_now_stateful,
    for_each_batch,
    stream_table,
    write_batch,
)

# Each task shuffles one partial aggregate per hero id, so a few partitions suffice at any scale.
STATE_PARTITIONS = 4

_SHARES_SCHEMA = (
    "hero_id long, localized_name string, picks long, wins long, percent double"
)


def stream_hero_pick_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the archive into ``pick_share``, aggregating picks, wins and share per picked hero."""
    folder = output_folder(spark, output_dir) / "pick_share"
    matches = stream_table(spark, data_dir, "match_archive")
    stream_writer = writer(matches, read_table(spark, data_dir, "heroes"), folder)
    run_available_now_stateful(stream_writer, spark, STATE_PARTITIONS)
    return read_current_totals(folder)


def read_current_totals(folder: SharedPath) -> DataFrame:
    """Read the latest totals that :func:`writer` committed to ``folder``."""
    latest_ids = sorted(map(int, (folder / "published").names()))[-1:]
    return (folder / "totals").read_folders(
        _SHARES_SCHEMA, [f"batch={i}" for i in latest_ids]
    )


def writer(
    matches: DataFrame, heroes: DataFrame, folder: SharedPath
) -> DataStreamWriter:
    """Build a writer that publishes running totals for :func:`read_current_totals`.

    The state is only two counters per hero id, so late rows are never dropped. Each micro-batch
    writes its own snapshot followed by a commit marker, so readers never see a partial write.
    """
    counts_df = (
        matches.select("radiant_win", explode_players("hero_id", "player_slot"))
        .groupBy("hero_id")
        .agg(count("*").alias("picks"), count_if(has_won()).alias("wins"))
    )

    def publish_totals(totals_df: DataFrame, batch_id: int) -> None:
        commit_marker = folder / "published" / str(batch_id)
        if commit_marker.exists():
            # A replayed batch must still update the state, without rewriting a snapshot in use.
            totals_df.write.format("noop").mode("overwrite").save()
            return
        shares_df = with_pick_shares(totals_df, heroes).dropna(subset="hero_id")
        write_batch(shares_df, folder / "totals", batch_id)
        commit_marker.write_text()

    return for_each_batch(counts_df, folder, publish_totals).outputMode("complete")
