"""Hero recommendations for each account, using item-based collaborative filtering."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode,
    inline,
    sqrt,
    when,
)

from lanewise.functions.players import is_named_account, select_player_fields
from lanewise.operators.heroes import hero_names
from lanewise.operators.ordering import top_k
from lanewise.operators.versions import latest_matches
from lanewise.operators.vocabulary import Vocabulary
from lanewise.sources.workspace import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are compared at this many decimals so that floating-point error does not break ties.
_TIE_DECIMALS = 9


def recommend_heroes(matches: DataFrame, heroes: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` unplayed heroes for each named account, breaking ties by lowest id.

    A hero's ``score`` is the sum of its similarities to the heroes in the account's pool. If the
    similarity matrix is small enough to broadcast, only each account's top candidates are emitted.
    """
    pools = materialize(hero_pools(matches, heroes))
    vocabulary = Vocabulary.of(heroes)
    if 0 < len(vocabulary) ** 2 <= MAX_BROADCAST_ROWS:
        scores = _top_scores_by_matrix(pools, vocabulary, n)
    else:
        scores = _all_scores_by_join(pools)
    top_n = top_k(
        scores, ["account_id"], [F.round("score", _TIE_DECIMALS).desc(), "hero_id"], n
    )
    with_names = top_n.join(hero_names(heroes), "hero_id")
    return with_names.select(
        "account_id", "place", "hero_id", "localized_name", "score"
    )


def hero_pools(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return each named account's ``pool``: the distinct catalogued heroes that it has played."""
    latest = latest_matches(matches, select_player_fields("account_id", "hero_id"))
    is_catalogued = Vocabulary.of(heroes).contains(col("hero_id"))
    players = latest.select(inline("players"))
    picks = players.filter(is_named_account(col("account_id")) & is_catalogued)
    return picks.groupBy("account_id").agg(collect_set("hero_id").alias("pool"))


def hero_similarities(pools: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` between the account sets of ``played`` and ``hero_id``."""
    pairs = pools.withColumn("played", explode("pool")).withColumn(
        "hero_id", explode("pool")
    )
    # Each hero is also paired with itself; that row holds the hero's total account count.
    self_count = F.max(
        when(col("played") == col("hero_id"), col("count").cast("double"))
    )
    count_a, count_b = (
        self_count.over(Window.partitionBy(hero)) for hero in ("played", "hero_id")
    )
    similarity = (col("count") / sqrt(count_a * count_b)).alias("similarity")
    return (
        pairs.groupBy("played", "hero_id")
        .count()
        .select("played", "hero_id", similarity)
    )


def _top_scores_by_matrix(pools: DataFrame, heroes: Vocabulary, n: int) -> DataFrame:
    """Score every hero for every account, and keep the top ``n`` plus any potential ties."""
    ids = np.array(heroes.ids)
    pairs = hero_similarities(pools).toArrow()
    matrix = np.zeros((len(ids), len(ids)))
    indices = tuple(
        ids.searchsorted(pairs[hero].to_numpy()) for hero in ("played", "hero_id")
    )
    matrix[indices] = pairs["similarity"].to_numpy()
    broadcast_matrix = pools.sparkSession.sparkContext.broadcast(matrix)
    k = min(max(n, 1), len(ids))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = np.repeat(
                np.arange(len(batch)), batch["pool"].value_lengths().to_numpy()
            )
            played = np.zeros((len(batch), len(ids)))
            played[row_idx, ids.searchsorted(batch["pool"].flatten().to_numpy())] = 1
            scores = (played @ broadcast_matrix.value) * (1 - played)
            threshold = np.partition(scores, -k)[:, [-k]] - 2 * 10.0**-_TIE_DECIMALS
            rows, cols = np.nonzero((scores > 0) & (scores >= threshold))
            arrays = [batch["account_id"].take(rows), ids[cols], scores[rows, cols]]
            yield pa.record_batch(arrays, ["account_id", "hero_id", "score"])

    return pools.mapInArrow(
        score_batches, "account_id long, hero_id long, score double"
    )


def _all_scores_by_join(pools: DataFrame) -> DataFrame:
    """Compute all positive scores with a join, avoiding a dense similarity matrix."""
    return (
        pools.repartition("account_id")
        .withColumn("played", explode("pool"))
        .join(broadcast_if_small(hero_similarities(pools)), "played")
        .filter(~array_contains("pool", col("hero_id")))
        .groupBy("account_id", "hero_id")
        .agg(F.sum("similarity").alias("score"))
    )
