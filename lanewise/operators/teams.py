"""Statistics for hero combinations: allies, opponents and full lineups.

A team is the set of distinct catalogued heroes on one side of a stored row. Combinations are built
within that row, so their per-row and distinct counts are bounded by the catalogue size rather than
the number of matches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    count,
    count_if,
    explode,
    posexplode,
    when,
)

from lanewise.functions.lists import slice_after, join_ids
from lanewise.functions.players import TEAM_SIZE, explode_sides, side_heroes, side_won
from lanewise.operators.planning import evaluate_once
from lanewise.operators.vocabulary import Vocabulary
from lanewise.sources.workspace import materialize

# Inverse minimum support: a trio is frequent if at least one in this many teams contains it.
FREQUENT_TRIO_ONE_IN = 1000


def pair_synergy(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute each allied hero pair's win record and the mean of their individual win rates."""
    teams = _teams(matches.dropna(subset="radiant_win"), heroes)
    exploded = teams.select("won", "team", explode("team").alias("hero_a"))
    # Each hero is also paired with itself; that row holds the hero's individual record.
    pairs = exploded.select("won", "hero_a", explode("team").alias("hero_b"))
    records = (
        pairs.filter(col("hero_a") <= col("hero_b"))
        .groupBy("hero_a", "hero_b")
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
        .withColumn("win_rate", col("wins") / col("games"))
    )
    is_self_pair = col("hero_a") == col("hero_b")
    hero_rate = F.max(when(is_self_pair, col("win_rate")))
    rate_a, rate_b = (
        hero_rate.over(Window.partitionBy(hero)) for hero in ("hero_a", "hero_b")
    )
    return records.withColumn("expected_rate", (rate_a + rate_b) / 2).filter(
        ~is_self_pair
    )


def counters(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute each hero's head-to-head record against every other hero that it has faced."""
    sides = _sides(matches.dropna(subset="radiant_win"), heroes)
    matchups = (
        sides.withColumn("radiant", explode("radiant"))
        .withColumn("dire", explode("dire"))
        .filter(col("radiant") != col("dire"))
        .groupBy("radiant", "dire")
        .agg(count("*").alias("games"), count_if("radiant_win").alias("radiant_wins"))
    )
    is_radiant = col("is_radiant")
    opponent = when(is_radiant, col("dire")).otherwise(col("radiant"))
    dire_wins = col("games") - col("radiant_wins")
    wins = when(is_radiant, col("radiant_wins")).otherwise(dire_wins)
    return (
        matchups.select("*", explode_sides("hero_id"))
        .groupBy("hero_id", opponent.alias("opponent_id"))
        .agg(F.sum("games").alias("games"), F.sum(wins).alias("wins"))
        .withColumn("win_rate", col("wins") / col("games"))
    )


def frequent_trios(
    matches: DataFrame, heroes: DataFrame, inverse_support: int = FREQUENT_TRIO_ONE_IN
) -> DataFrame:
    """Find trios that occur in at least ``1 / inverse_support`` of teams with three or more heroes.

    Counts are exact, since a counter for every possible trio is no larger than a sketch would be.
    """
    teams = _teams(matches, heroes).filter(array_size("team") >= 3)
    trios = (
        teams.select("team", posexplode("team").alias("skip_a", "hero_a"))
        .withColumn("team", slice_after("team", "skip_a"))
        .select("*", posexplode("team").alias("skip_b", "hero_b"))
        .select(
            "*", posexplode(slice_after("team", "skip_b")).alias("skip_c", "hero_c")
        )
    )
    # Each team has exactly one first trio, so counting those gives the team count in the same pass.
    is_first_trio = col("skip_a") + col("skip_b") + col("skip_c") == 0
    counts = materialize(
        trios.groupBy("hero_a", "hero_b", "hero_c").agg(
            count("*").alias("n_teams"), count_if(is_first_trio).alias("n_first")
        )
    )
    with_total = counts.withColumn("all_teams", counts.agg(F.sum("n_first")).scalar())
    return with_total.filter(col("n_teams") * inverse_support >= col("all_teams")).drop(
        "n_first"
    )


def similar_lineups(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute each full lineup's win record and the combined record of those differing by one hero.

    Two such lineups share exactly one four-hero subset. Aggregating by subset therefore covers all
    neighbours without pairwise comparisons, and each subset has at most one lineup per hero.
    """
    lineups = (
        _teams(matches.dropna(subset="radiant_win"), heroes)
        .filter(array_size("team") == TEAM_SIZE)
        .groupBy("team")
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
    )
    subset_window = Window.partitionBy(array_remove("team", col("left_out")))
    by_subset = lineups.withColumn("left_out", explode("team")).select(
        *lineups.columns,
        (F.sum("games").over(subset_window) - col("games")).alias("near_games"),
        (F.sum("wins").over(subset_window) - col("wins")).alias("near_wins"),
    )
    records = by_subset.groupBy(*lineups.columns).agg(
        F.sum("near_games").alias("near_games"), F.sum("near_wins").alias("near_wins")
    )
    return records.select(join_ids(col("team")).alias("lineup"), "*").drop("team")


def _sides(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    vocabulary = Vocabulary.of(heroes)
    radiant, dire = map(vocabulary.known_set, side_heroes())
    sides = evaluate_once(matches, radiant=radiant, dire=dire)
    return sides.select("radiant_win", "radiant", "dire")


def _teams(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    teams = _sides(matches, heroes).select("radiant_win", explode_sides("team"))
    return teams.select("team", side_won().alias("won"))
