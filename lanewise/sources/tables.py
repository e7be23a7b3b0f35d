"""Readers for the crawler's tables: ``<data_dir>/<name>.parquet``, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.schemas import TABLES
from lanewise.sources.paths import SharedPath


def table_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    """Return the path of the table ``name``."""
    return SharedPath(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so that no file is opened until a job runs."""
    return table_path(spark, data_dir, name).read_parquet(TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
