"""Reports on player performances, accounts and teams."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.operators import (
    accounts,
    cohorts,
    leagues,
    performances,
    previews,
    ratings,
    recommendations,
    teammates,
)
from lanewise.sources.tables import read_table, read_tables


def player_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archive to one row per player, with side and outcome."""
    return performances.outcomes(read_table(spark, data_dir, "match_archive"))


def player_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-hero percentile ranks for each performance's gold and experience rates."""
    return performances.percentiles(
        *read_tables(spark, data_dir, "match_archive", "heroes")
    )


def account_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's career totals and most-played hero."""
    return accounts.career_stats(read_table(spark, data_dir, "match_archive"))


def account_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-anonymous account's longest win and loss streaks and current streak."""
    return accounts.streaks(read_table(spark, data_dir, "match_archive"))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each non-anonymous account's matches, splitting on gaps of more than an hour."""
    return accounts.sessionize(read_table(spark, data_dir, "match_archive"))


def account_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each non-anonymous account's Elo rating, updated weekly from match outcomes."""
    return ratings.elo_ratings(read_table(spark, data_dir, "match_archive"))


def account_hero_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unplayed heroes per non-anonymous account using collaborative filtering."""
    tables = read_tables(spark, data_dir, "match_archive", "heroes")
    return recommendations.recommend_heroes(*tables)


def account_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of non-anonymous accounts, in cohorts by week of first match."""
    return cohorts.retention(read_table(spark, data_dir, "match_archive"))


def pre_match_team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each side's games, wins and experience with its heroes as of the match start."""
    return previews.prematch_team_records(read_table(spark, data_dir, "match_archive"))


def frequent_teammates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account pairs with at least three matches as teammates, and their joint results."""
    return teammates.frequent_pairs(read_table(spark, data_dir, "match_archive"))


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the frequent-teammate graph."""
    return teammates.groups(read_table(spark, data_dir, "match_archive"))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings per league: each registered team's games, wins, losses and rank."""
    return leagues.standings(
        *read_tables(spark, data_dir, "match_summaries", "match_archive")
    )
