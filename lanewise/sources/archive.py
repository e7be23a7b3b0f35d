"""Readers for match archive files, where each record contains a ``matches`` array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, posexplode

from lanewise.functions.records import conformed_fields
from lanewise.schemas import ARCHIVE_LINE, MATCH
from lanewise.sources.documents import parse_documents


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as one row per line, with ``file_name`` and ``payload``."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select("_metadata.file_name", col("value").alias("payload"))


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed ``document``, or record its rejection ``reason``.

    Archives span many source schema versions, so validation only requires a ``matches`` array and
    no type mismatches. Missing fields become null.
    """
    return parse_documents(lines, ARCHIVE_LINE, col("document.matches").isNotNull())


def explode_archive_matches(parsed: DataFrame, *line_cols: str) -> DataFrame:
    """Explode valid lines to one row per match, with the array index as ``match_no``."""
    exploded = parsed.select(
        *line_cols, posexplode("document.matches").alias("match_no", "match")
    )
    return exploded.select(*line_cols, "match_no", "match.*")


def read_parquet_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive that was converted to Parquet as is, returning one row per match.

    These files have an inferred schema, so fields are resolved by name and cast to the expected
    types. Fractional values are truncated, and missing or incompatible values become null.
    """
    exploded = spark.read.parquet(path).select(explode("matches").alias("match"))
    return exploded.select(
        conformed_fields(col("match"), exploded.schema["match"].dataType, MATCH)
    )
