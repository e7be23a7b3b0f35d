"""Ingestion jobs that parse raw JSON into typed rows and quarantine malformed records."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lanewise.functions.lists import array_sum
from lanewise.functions.players import player_count
from lanewise.sources import catalogues, responses
from lanewise.sources.archive import explode_archive_matches, parse_archive_lines
from lanewise.sources.documents import rejections
from lanewise.sources.sinks import JobOutput
from lanewise.sources.tables import read_table
from lanewise.sources.workspace import cached


def ingest_match_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the JSON archive to the Parquet table ``ingested_matches``, one row per match.

    Malformed lines are quarantined in ``unreadable_lines``. Each run overwrites both tables, so the
    job is idempotent. Returns the matches with ``players`` aggregated to a count and total kills.
    """
    output = JobOutput(spark, output_dir, overwrite=True)
    with cached(
        parse_archive_lines(read_table(spark, data_dir, "archive_lines"))
    ) as parsed:
        matches = output.table(
            "ingested_matches", explode_archive_matches(parsed, "line_id")
        )
        output.set_aside("unreadable_lines", rejections(parsed))
    totals = {
        "n_players": player_count(),
        "total_kills": array_sum(col("players.kills")),
    }
    return matches.withColumns(totals).drop("players")


def decode_sequence_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse match feed pages and return one row per player in each valid page.

    Writes nested matches to ``sequence_matches`` and invalid pages to ``sequence_rejects``.
    """
    output = JobOutput(spark, output_dir, overwrite)
    return _explode_players(
        _decode_responses(
            spark, data_dir, "sequence", responses.sequence_matches, output
        )
    )


def decode_history_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse valid history pages into one row per player, with the page's pagination counters.

    Writes nested summaries to ``history_matches`` and invalid pages to ``history_rejects``.
    """
    output = JobOutput(spark, output_dir, overwrite)
    return _explode_players(
        _decode_responses(
            spark, data_dir, "history", responses.history_summaries, output
        )
    )


def decode_match_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse valid match detail responses into one row per ability upgrade.

    Writes matches with all player and upgrade fields to ``detail_matches``, and invalid responses
    to ``detail_rejects``.
    """
    output = JobOutput(spark, output_dir, overwrite)
    details = _decode_responses(
        spark, data_dir, "detail", responses.detail_matches, output
    )
    key_cols = ["response_id", "player_no", "upgrade_no"]
    match_cols = ["match_id", "start_time", "radiant_win", "duration"]
    player_cols = [
        "account_id",
        "player_slot",
        "hero_id",
        "player_level",
        "hero_damage",
    ]
    upgrade_cols = ["ability", "upgrade_time", "upgrade_level"]
    return responses.flatten_upgrades(details).select(
        *key_cols, *match_cols, *player_cols, *upgrade_cols
    )


def load_hero_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load one row per hero per file, writing malformed files to ``unreadable_heroes_files``."""
    entries = _load_catalogue(
        spark, data_dir, "heroes", JobOutput(spark, output_dir, overwrite)
    )
    return entries.withColumnRenamed("id", "hero_id").drop("n_entries")


def load_item_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load one row per item per file, writing malformed files to ``unreadable_items_files``."""
    entries = _load_catalogue(
        spark, data_dir, "items", JobOutput(spark, output_dir, overwrite)
    )
    return entries.withColumnsRenamed({"id": "item_id", "n_entries": "n_items"})


def _decode_responses(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    extract_matches: Callable[[DataFrame], DataFrame],
    output: JobOutput,
) -> DataFrame:
    raw = read_table(spark, data_dir, f"{kind}_responses")
    with cached(responses.parse_responses(raw, kind)) as parsed:
        output.set_aside(f"{kind}_rejects", rejections(parsed))
        return output.table(f"{kind}_matches", extract_matches(parsed))


def _explode_players(matches: DataFrame) -> DataFrame:
    players = responses.flatten(matches.drop("fetched_at"), "players", "player_no")
    return _move_columns_first(players, "response_id", "match_no", "player_no")


def _load_catalogue(
    spark: SparkSession, data_dir: str, kind: str, output: JobOutput
) -> DataFrame:
    files = read_table(spark, data_dir, "catalogue_files").filter(col("kind") == kind)
    parsed = catalogues.parse_catalogues(files, kind)
    output.set_aside(
        f"unreadable_{kind}_files", catalogues.unreadable_catalogues(parsed)
    )
    entries = catalogues.catalogue_entries(parsed, kind, "file_name", "issued_on")
    return _move_columns_first(entries, "file_name", "entry_no")


def _move_columns_first(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.select(
        *key_cols, *[column for column in df.columns if column not in key_cols]
    )
