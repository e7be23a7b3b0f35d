"""Item reports based on players' end-of-match inventories."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import items
from lanewise.sources.tables import read_tables


def item_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inventory frequency and win rate of each catalogued item."""
    return items.win_rates(*read_tables(spark, data_dir, "match_archive", "shop_items"))


def top_item_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common final inventories per hero, with win counts."""
    return items.top_builds(*read_tables(spark, data_dir, "match_archive", "heroes"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets with a minimum support of 0.2% of non-empty inventories."""
    return items.frequent_sets(
        *read_tables(spark, data_dir, "match_archive", "shop_items")
    )


def hero_signature_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's three most distinctive items relative to overall item usage."""
    tables = read_tables(spark, data_dir, "match_archive", "heroes", "shop_items")
    return items.signature_items(*tables)
