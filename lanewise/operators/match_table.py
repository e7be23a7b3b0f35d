"""A table of the latest version of each match, maintained by upserting feed pages."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, isnull, lit, struct, when
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from lanewise.operators.versions import latest_matches, newest
from lanewise.schemas import TABLES
from lanewise.sources.keyed_table import KeyedTable
from lanewise.sources.paths import SharedPath
from lanewise.sources.responses import parse_responses

# Ids increase over time, so a batch of recent matches touches few blocks. A fully populated block
# takes a few gigabytes.
MATCH_IDS_PER_BLOCK = 10_000_000


def match_table(
    folder: SharedPath,
    metadata_field: StructField,
    block_width: int = MATCH_IDS_PER_BLOCK,
) -> KeyedTable:
    """Return a table of full match rows, with source page lineage and a ``metadata_field``."""
    lineage = [
        StructField("response_id", LongType()),
        StructField("match_no", IntegerType()),
    ]
    schema = StructType([*TABLES["match_archive"], *lineage, metadata_field])
    return KeyedTable(folder, schema, "match_id", block_width)


def parse_feed_pages(pages: DataFrame) -> DataFrame:
    """Parse pages for a merge, setting a rejection ``reason`` if a match id overflows 64 bits."""
    parsed = parse_responses(pages.withColumn("received", col("payload")), "sequence")
    has_null_key = exists("document.result.matches.match_id", isnull)
    overrides = {
        "reason": when(has_null_key, "unusable_match_id").otherwise(col("reason")),
        "payload": when(has_null_key, col("received")).otherwise(col("payload")),
        "document": when(~has_null_key, col("document")),
    }
    return parsed.withColumns(overrides).drop("received")


def latest_versions(versions: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the most recently fetched version of each match.

    Ties prefer a feed page to the archive, then the higher response id, then the later position
    within the page.
    """
    recency = struct("fetched_at", "response_id", "match_no")
    return newest(versions, ["match_id"], recency, **aggregations)


def open_upsert_table(
    folder: SharedPath, block_width: int = MATCH_IDS_PER_BLOCK
) -> KeyedTable:
    """Open the target table for :func:`upsert` in ``folder``."""
    return match_table(folder, StructField("in_archive", BooleanType()), block_width)


def upsert(table: KeyedTable, archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into a table from :func:`open_upsert_table`, initialised from ``archive``.

    Returns the table with an ``action`` per match: ``inserted`` if it was not in the archive,
    ``updated`` if a page replaced it, and otherwise ``kept``. The latest version is always retained,
    so merges are idempotent and pages may be merged in any order and in any batches.
    """
    archive_metadata = {
        "response_id": lit(None).cast("long"),
        "match_no": lit(None).cast("int"),
        "in_archive": lit(True),
    }
    table.create(latest_matches(archive).withColumns(archive_metadata))
    table.merge(
        f"upsert-{uuid.uuid4().hex}",
        updates.withColumn("in_archive", lit(False)),
        lambda versions: latest_versions(versions, in_archive=F.max("in_archive")),
    )
    action = (
        when(~col("in_archive"), "inserted")
        .when(col("response_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    return table.read().withColumn("action", action)
