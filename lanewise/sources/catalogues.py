"""Readers for hero and item catalogue files, each a single line of JSON.

Unlike match pages, catalogues are parsed permissively, entry by entry: a missing field or type
mismatch produces a null without affecting other fields or entries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    posexplode,
    schema_of_variant,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField

from lanewise.operators.versions import newest
from lanewise.schemas import CATALOGUE_ENTRIES
from lanewise.sources.archive import read_json_lines
from lanewise.sources.documents import with_json_object

# Maps each schema type to a regex matching the compatible variant types.
_ACCEPTED_TYPES = {"long": "^(BIGINT|DECIMAL|DOUBLE)", "string": "^STRING"}


def parse_catalogues(files: DataFrame, kind: str) -> DataFrame:
    """Add an ``entries`` column with the ``result.<kind>`` array, or null for malformed files."""
    entries = try_variant_get("json_object", f"$.result.{kind}", "array<variant>")
    return with_json_object(files).withColumn("entries", entries).drop("json_object")


def catalogue_entries(parsed: DataFrame, kind: str, *file_cols: str) -> DataFrame:
    """Explode entries into rows with ``entry_no``, typed fields and the file's ``n_entries``."""
    exploded = parsed.select(
        *file_cols,
        array_size("entries").alias("n_entries"),
        posexplode("entries").alias("entry_no", "entry"),
    )
    return exploded.select(
        *file_cols,
        "entry_no",
        *map(_read_field, CATALOGUE_ENTRIES[kind]),
        "n_entries",
    )


def unreadable_catalogues(parsed: DataFrame) -> DataFrame:
    """Return files with no entries array, such as truncated downloads and error responses."""
    return parsed.filter(col("entries").isNull()).drop("entries")


def latest_catalogue(files: DataFrame, kind: str) -> DataFrame:
    """Return the latest valid catalogue file of ``kind``, as at most one row."""
    parsed = parse_catalogues(files.filter(col("kind") == kind), kind)
    valid_files = parsed.filter(col("entries").isNotNull()).drop("entries")
    return valid_files.orderBy(desc("issued_on"), desc("file_name")).limit(1)


def read_catalogue(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the entries of the catalogue file at ``path``."""
    return catalogue_entries(parse_catalogues(read_json_lines(spark, path), kind), kind)


def deduplicate_entries(entries: DataFrame, kind: str) -> DataFrame:
    """Drop null ids and keep the last entry per id, so that ``id`` is a unique join key."""
    last_entries = newest(entries.dropna(subset="id"), ["id"], col("entry_no"))
    return last_entries.select(CATALOGUE_ENTRIES[kind].names)


def _read_field(field: StructField) -> Column:
    value = try_variant_get("entry", f"$.{field.name}", "variant")
    is_valid_type = schema_of_variant(value).rlike(
        _ACCEPTED_TYPES[field.dataType.typeName()]
    )
    return when(is_valid_type, value.try_cast(field.dataType)).alias(field.name)
