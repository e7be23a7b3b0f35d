"""Reports on the server clusters."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import servers
from lanewise.sources.tables import read_table


def side_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Radiant win rate and duration by cluster, lobby type and mode, with subtotals."""
    return servers.side_balance(read_table(spark, data_dir, "match_archive"))


def cluster_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent matches per cluster, for capacity planning."""
    return servers.peak_concurrency(read_table(spark, data_dir, "match_archive"))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active accounts per cluster."""
    return servers.active_accounts(read_table(spark, data_dir, "match_archive"))
