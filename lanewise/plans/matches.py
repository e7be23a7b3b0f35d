"""Reports on match outcomes."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import matches
from lanewise.sources.tables import read_table


def leaver_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team win rates by the number of leavers on each side."""
    return matches.leaver_records(read_table(spark, data_dir, "match_archive"))


def building_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per tower and barracks, and its side's win rate when destroyed."""
    return matches.building_records(read_table(spark, data_dir, "match_archive"))
