"""Human-readable views of the win models' input features.

:mod:`lanewise.models.examples` returns the same rows with ``features`` as vectors for training.
Here a vector is shown as its length and its non-zero entries, such as ``3:1,17:2``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lanewise.functions.lists import join_ids
from lanewise.functions.sampling import SPLIT_SEED, is_test_match
from lanewise.functions.vectors import vector_summary
from lanewise.models import examples
from lanewise.operators.lineups import hero_list
from lanewise.operators.vocabulary import Vocabulary
from lanewise.sources.tables import read_table, read_tables


def team_lineup_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's lineup and hero-count vector, labelled 1 for a win and 0 for a loss."""
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    teams = examples.team_examples(matches, Vocabulary.of(heroes))
    lineup = join_ids(hero_list("team")).alias("lineup")
    return teams.select("match_id", "label", lineup, *vector_summary("features"))


def matchup_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two mirrored vectors of both lineups for every decided match, whichever side won."""
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    matchups = examples.pooled_matchup_examples(matches, Vocabulary.of(heroes))
    return matchups.select("match_id", "label", *vector_summary("features"))


def item_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's item-count vector, labelled 1 for a win and 0 for a loss."""
    matches, items = read_tables(spark, data_dir, "match_archive", "shop_items")
    item_vectors = examples.item_examples(matches, examples.item_vocabulary(items))
    return item_vectors.select(
        "match_id", "player_slot", "label", *vector_summary("features")
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Flag whether each match is in the win models' training set (about 70%) or test set."""
    matches = read_table(spark, data_dir, "match_archive")
    counts = matches.groupBy("match_id").agg(count("*").alias("n_rows"))
    return counts.withColumn("is_train", ~is_test_match(seed))
