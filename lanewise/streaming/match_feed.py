"""Ingest match feed pages into a table deduplicated by match id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField

from lanewise.functions.players import player_count
from lanewise.operators.match_table import (
    MATCH_IDS_PER_BLOCK,
    match_table,
    latest_versions,
    parse_feed_pages,
)
from lanewise.sources.documents import rejections
from lanewise.sources.keyed_table import KeyedTable
from lanewise.sources.paths import SharedPath
from lanewise.sources.responses import sequence_matches
from lanewise.sources.sinks import output_folder
from lanewise.sources.workspace import cached
from lanewise.streaming.runtime import (
    run_available_now,
    for_each_batch,
    stream_table,
    write_batch,
)

# Compact pending versions once write amplification is at most MAX_REWRITE_FACTOR, or once readers
# would have to open MAX_WAITING_BATCHES uncompacted batches.
MAX_REWRITE_FACTOR = 4
MAX_WAITING_BATCHES = 100


def stream_ingest_sequence_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_width: int = MATCH_IDS_PER_BLOCK,
) -> DataFrame:
    """Stream feed pages into ``match_feed``, keeping the latest version of each match."""
    folder = output_folder(spark, output_dir) / "match_feed"
    run_available_now(
        writer(stream_table(spark, data_dir, "sequence_responses"), folder, block_width)
    )
    return read_feed_matches(folder).select(
        "match_id",
        "response_id",
        "fetched_at",
        "match_seq_num",
        "start_time",
        "radiant_win",
        "positive_votes",
        player_count().alias("n_players"),
        "n_deliveries",
    )


def writer(
    pages: DataFrame, folder: SharedPath, block_width: int = MATCH_IDS_PER_BLOCK
) -> DataStreamWriter:
    """Add valid pages to the :func:`feed_matches`, and the others to ``folder/rejected_pages``.

    A batch only appends its matches to ``folder/versions``. They are compacted into the table
    ``folder/matches`` once enough of them wait to be worth rewriting their blocks, so the bytes
    written stay in proportion to those received. The files are the only state, so a correction can
    arrive however late. ``n_deliveries`` counts a match's listings.
    """
    table = _open_match_table(folder, block_width)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_compacted_id = int(table.snapshot()[0] or -1)
        if batch_id <= last_compacted_id:
            return
        with cached(batch_df) as parsed_df:
            write_batch(rejections(parsed_df), folder / "rejected_pages", batch_id)
            matches_df = sequence_matches(parsed_df).withColumn("n_deliveries", lit(1))
            write_batch(_merge_versions(matches_df), folder / "versions", batch_id)
        partitions = [f"batch={i}" for i in range(last_compacted_id + 1, batch_id + 1)]
        pending_df = (folder / "versions").read_folders(table.schema, partitions)
        pending_bytes = sum(
            (folder / "versions" / partition).size() for partition in partitions
        )
        if len(partitions) >= MAX_WAITING_BATCHES or (
            pending_bytes * MAX_REWRITE_FACTOR >= table.bytes_to_rewrite(pending_df)
        ):
            table.merge(str(batch_id), pending_df, _merge_versions)

    return for_each_batch(parse_feed_pages(pages), folder, ingest_batch)


def read_feed_matches(folder: SharedPath) -> DataFrame:
    """Read the latest full record of each match that :func:`writer` stored in ``folder``."""
    table = _open_match_table(folder)
    versions_dir = folder / "versions"
    last_compacted_id, base_df = table.snapshot()
    batch_ids = map(int, versions_dir.partition_values("batch"))
    partitions = [f"batch={i}" for i in batch_ids if i > int(last_compacted_id or -1)]
    pending_df = versions_dir.read_folders(table.schema, partitions)
    merged_df = _merge_versions(
        base_df.join(pending_df, "match_id", "left_semi").unionByName(pending_df)
    )
    return base_df.join(pending_df, "match_id", "left_anti").unionByName(merged_df)


def _open_match_table(
    folder: SharedPath, block_width: int = MATCH_IDS_PER_BLOCK
) -> KeyedTable:
    return match_table(
        folder / "matches", StructField("n_deliveries", LongType()), block_width
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    return latest_versions(versions, n_deliveries=F.sum("n_deliveries"))
