"""Parsers for the match source's three response types. Any error rejects the whole response."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    posexplode_outer,
)

from lanewise.functions.lists import true_condition_names
from lanewise.functions.records import is_complete
from lanewise.schemas import (
    DETAIL_RESPONSE,
    HISTORY_PAGE,
    OPTIONAL_PLAYER_FIELDS,
    PAGING_COUNTERS,
    SEQUENCE_PAGE,
)
from lanewise.sources.documents import parse_documents

# The schema and optional fields of each response type.
RESPONSE_KINDS = {
    "sequence": (SEQUENCE_PAGE, OPTIONAL_PLAYER_FIELDS),
    "history": (HISTORY_PAGE, frozenset()),
    "detail": (DETAIL_RESPONSE, frozenset()),
}


def parse_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Parse each response into a typed ``document``, or set the ``reason`` it failed validation."""
    schema, optional_fields = RESPONSE_KINDS[kind]
    return parse_documents(
        responses, schema, is_complete(schema, optional_fields, "document")
    )


def sequence_matches(parsed: DataFrame) -> DataFrame:
    """Explode valid feed pages into one row per match, with its position as ``match_no``."""
    return _explode_page_matches(parsed)


def history_summaries(parsed: DataFrame) -> DataFrame:
    """Explode valid history pages into one row per match summary, with page status and counters."""
    return _explode_page_matches(parsed, "status", *PAGING_COUNTERS)


def detail_matches(parsed: DataFrame) -> DataFrame:
    """Return one row per valid single-match response, with players and ability upgrades nested."""
    valid = parsed.filter(col("reason").isNull())
    return valid.select("response_id", "fetched_at", "document.result.*")


def pagination_errors(parsed: DataFrame) -> DataFrame:
    """Return valid history pages with inconsistent counters, one row per page and ``fault``."""
    pages = parsed.select(
        "response_id",
        *[f"document.result.{counter}" for counter in PAGING_COUNTERS],
        array_size("document.result.matches").alias("n_listed"),
    )
    error_conditions = {
        "miscounted": col("num_results") != col("n_listed"),
        "exceeds_total": col("n_listed") + col("results_remaining")
        > col("total_results"),
        "negative": least(*PAGING_COUNTERS) < 0,
    }
    return pages.withColumn("fault", explode(true_condition_names(error_conditions)))


def flatten(df: DataFrame, array_column: str, index_column: str) -> DataFrame:
    """Explode ``array_column`` into one row per struct, with a zero-based ``index_column``.

    A row with an empty array is kept, with index -1 and null fields.
    """
    other_columns = [column for column in df.columns if column != array_column]
    exploded = df.select(
        *other_columns, posexplode_outer(array_column).alias(index_column, "record")
    )
    return exploded.select(
        *other_columns, coalesce(index_column, lit(-1)).alias(index_column), "record.*"
    )


def flatten_upgrades(details: DataFrame) -> DataFrame:
    """Return one row per ability upgrade, with all of its match and player fields."""
    players = flatten(details, "players", "player_no").withColumnRenamed(
        "level", "player_level"
    )
    upgrades = flatten(players, "ability_upgrades", "upgrade_no")
    return upgrades.withColumnsRenamed(
        {"time": "upgrade_time", "level": "upgrade_level"}
    )


def _explode_page_matches(parsed: DataFrame, *page_fields: str) -> DataFrame:
    exploded = parsed.select(
        "response_id",
        "fetched_at",
        *[f"document.result.{field}" for field in page_fields],
        posexplode("document.result.matches").alias("match_no", "match"),
    )
    return exploded.select(
        "response_id", "fetched_at", "match_no", *page_fields, "match.*"
    )
