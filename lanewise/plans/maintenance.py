"""Maintenance jobs that compact, merge and incrementally update derived tables."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.players import player_count
from lanewise.operators import crawl, match_table
from lanewise.operators.daily_totals import DailyHeroTotals
from lanewise.sources.documents import rejections
from lanewise.sources.responses import sequence_matches
from lanewise.sources.sinks import JobOutput, append_new_rows, output_folder
from lanewise.sources.tables import read_table, read_tables
from lanewise.sources.workspace import cached


def compact_match_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive by match into ``compacted_matches``, partitioned by start date.

    Each run overwrites the table. Returns its main columns with per-match row and fetch counts.
    """
    compacted = crawl.compact_matches(read_table(spark, data_dir, "match_archive"))
    output = JobOutput(spark, output_dir, overwrite=True)
    table = output.table(
        "compacted_matches", compacted, partition_by="start_date", rebalance=False
    )
    return table.select(
        "match_id",
        "start_date",
        "fetched_at",
        "radiant_win",
        "cluster",
        "positive_votes",
        player_count().alias("n_players"),
        "n_rows",
        "n_fetches",
    )


def merge_match_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Combine archive, details and summaries into ``known_matches``, one row per match."""
    sources = read_tables(
        spark, data_dir, "match_archive", "match_details", "match_summaries"
    )
    output = JobOutput(spark, output_dir, overwrite)
    return output.table("known_matches", crawl.known_matches(*sources))


def upsert_fetched_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_width: int = match_table.MATCH_IDS_PER_BLOCK,
) -> DataFrame:
    """Upsert matches from fetched feed pages into ``match_table``, keeping the latest versions.

    The first run bootstraps the table from the archive, partitioned into ranges of ``block_width``
    match ids. An upsert rewrites only the affected partitions. Invalid pages are appended to
    ``rejected_pages``. Returns each match with its upsert action.
    """
    archive, pages = read_tables(spark, data_dir, "match_archive", "sequence_responses")
    folder = output_folder(spark, output_dir)
    table = match_table.open_upsert_table(folder / "match_table", block_width)
    with cached(match_table.parse_feed_pages(pages)) as parsed:
        append_new_rows(rejections(parsed), folder / "rejected_pages", ["response_id"])
        matches = match_table.upsert(table, archive, sequence_matches(parsed))
    return matches.select(
        "match_id",
        "action",
        "fetched_at",
        "match_seq_num",
        "start_time",
        "radiant_win",
        "duration",
        "positive_votes",
        player_count().alias("n_players"),
    )


def incremental_daily_hero_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``daily_hero_totals`` incrementally, with one batch per fetch week.

    Later runs resume from the first week that is incomplete or has new rows. Returns the picks,
    picks with a known outcome and wins per start date and hero after the last batch.
    """
    totals = DailyHeroTotals(output_folder(spark, output_dir) / "daily_hero_totals")
    totals.apply_weekly(read_table(spark, data_dir, "match_archive"))
    return totals.read()
