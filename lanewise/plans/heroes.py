"""Hero reports: per-hero statistics, team compositions and ability progression."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.models.strength import hero_strengths
from lanewise.operators import abilities, heroes, teams
from lanewise.sources.tables import read_table, read_tables


def most_played_heroes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten heroes by descending pick count, with their pick share."""
    return heroes.most_played(*_read_matches_and_heroes(spark, data_dir))


def top_heroes_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-picked heroes per server cluster, to compare regional preferences."""
    return heroes.most_played_by_cluster(*_read_matches_and_heroes(spark, data_dir))


def weekly_hero_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's weekly pick share and rank, to track popularity trends."""
    return heroes.weekly_trends(*_read_matches_and_heroes(spark, data_dir))


def hero_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pick count and win rate of each catalogued hero, overall and by side."""
    return heroes.win_rates(*_read_matches_and_heroes(spark, data_dir))


def hero_win_rate_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hero win rates by match duration, to identify early-game and late-game heroes."""
    return heroes.win_rates_by_duration(*_read_matches_and_heroes(spark, data_dir))


def hero_stat_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each role statistic's distribution per hero and compare winners with losers."""
    return heroes.stat_profiles(*_read_matches_and_heroes(spark, data_dir))


def approx_hero_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of each role statistic per hero."""
    return heroes.stat_quantiles(*_read_matches_and_heroes(spark, data_dir))


def hero_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hero's win odds ratio, controlling for the other heroes in the match."""
    return hero_strengths(*_read_matches_and_heroes(spark, data_dir))


def hero_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each allied hero pair's win rate with that expected from individual win rates."""
    return teams.pair_synergy(*_read_matches_and_heroes(spark, data_dir))


def hero_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's head-to-head results against each opposing hero."""
    return teams.counters(*_read_matches_and_heroes(spark, data_dir))


def approx_frequent_hero_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent hero trios with a minimum support of 0.1% of teams."""
    return teams.frequent_trios(*_read_matches_and_heroes(spark, data_dir))


def similar_lineup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results for each five-hero lineup and for lineups that differ by one hero."""
    return teams.similar_lineups(*_read_matches_and_heroes(spark, data_dir))


def skill_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hero's three most common builds for the first six ability upgrades."""
    return abilities.skill_openings(read_table(spark, data_dir, "match_details"))


def level_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's time to reach each level, based on ability upgrade times."""
    return abilities.level_timings(read_table(spark, data_dir, "match_details"))


def _read_matches_and_heroes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "match_archive", "heroes")
