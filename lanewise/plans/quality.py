"""Data quality jobs that check the validity and completeness of the crawled data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, explode, lit

from lanewise.operators import crawl, quality
from lanewise.operators.versions import latest_matches
from lanewise.sources.census import profile_fields
from lanewise.sources.documents import rejections
from lanewise.sources.responses import (
    RESPONSE_KINDS,
    pagination_errors,
    parse_responses,
)
from lanewise.sources.sinks import JobOutput
from lanewise.sources.tables import read_table, read_tables
from lanewise.sources.workspace import cached

PAYLOAD_TABLES = (
    "archive_lines",
    "sequence_responses",
    "history_responses",
    "detail_responses",
)


def validate_match_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return one row per match and violated validation rule, such as ``not_five_a_side``.

    Writes the full latest record of each match to ``sound_matches`` if it is valid, or to
    ``quarantined_matches`` with its rule violations otherwise.
    """
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    output = JobOutput(spark, output_dir, overwrite)
    is_valid = array_size("rules") == 0
    with cached(
        quality.with_rule_violations(latest_matches(matches), heroes)
    ) as validated:
        output.table("sound_matches", validated.filter(is_valid).drop("rules"))
        quarantined = output.set_aside(
            "quarantined_matches", validated.filter(~is_valid)
        )
    return quarantined.select("match_id", explode("rules").alias("rule"))


def rejected_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return responses that fail schema validation, with the rejection reason.

    Writes them with their payloads to ``quarantined_responses`` for inspection and refetching.
    """

    def get_rejections(kind: str) -> DataFrame:
        parsed = parse_responses(read_table(spark, data_dir, f"{kind}_responses"), kind)
        return rejections(parsed).select(lit(kind).alias("source"), "*")

    all_rejections = reduce(DataFrame.unionByName, map(get_rejections, RESPONSE_KINDS))
    output = JobOutput(spark, output_dir, overwrite)
    return output.set_aside("quarantined_responses", all_rejections).drop("payload")


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and JSON types in the raw payloads to detect schema drift."""

    def profile_table(table_name: str) -> DataFrame:
        fields = profile_fields(read_table(spark, data_dir, table_name))
        return fields.select(lit(table_name).alias("source_table"), "*")

    return reduce(DataFrame.unionByName, map(profile_table, PAYLOAD_TABLES))


def uncatalogued_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hero and item ids in matches that analyses exclude for having no catalogue entry."""
    tables = read_tables(spark, data_dir, "match_archive", "heroes", "shop_items")
    return quality.uncatalogued_ids(*tables)


def reconcile_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose history summary is inconsistent with their full record."""
    tables = read_tables(spark, data_dir, "match_summaries", "match_archive")
    return quality.summary_mismatches(*tables)


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing sequence numbers that the crawler needs to backfill."""
    return crawl.sequence_gaps(read_table(spark, data_dir, "match_archive"))


def detail_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches in history listings whose outcome has not been fetched yet."""
    tables = read_tables(
        spark, data_dir, "match_summaries", "match_archive", "match_details"
    )
    return crawl.fetch_backlog(*tables)


def fetch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion latency per match date, to determine when daily metrics are final."""
    return crawl.fetch_delays(read_table(spark, data_dir, "match_archive"))


def history_paging_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history pages with invalid pagination counters, which may indicate missed matches."""
    pages = read_table(spark, data_dir, "history_responses")
    return pagination_errors(parse_responses(pages, "history"))
