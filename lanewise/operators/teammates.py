"""Frequent teammate pairs and the groups (connected components) that they form."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lanewise.functions.players import player_count
from lanewise.operators.accounts import account_sides
from lanewise.operators.components import connected_components
from lanewise.operators.ordering import top_k
from lanewise.sources.workspace import materialize

MIN_SHARED_MATCHES = 3
# A side has five accounts unless its record is corrupt. Above this size it counts as oversized.
MAX_UNSALTED_SIDE_SIZE = 64

_PAIR_KEYS = ["account_a", "account_b"]
_SIDE_KEYS = ["match_id", "is_radiant"]


def frequent_pairs(
    matches: DataFrame,
    min_games: int = MIN_SHARED_MATCHES,
    max_plain_side: int = MAX_UNSALTED_SIDE_SIZE,
) -> DataFrame:
    """Return the win record of each account pair that shared a side at least ``min_games`` times.

    Normal-sized sides are paired within the row, so the cost per account grows only with its own
    matches. Oversized sides use prefix filtering and a salted join, which is also exact.
    """
    sides = account_sides(matches)
    if matches.filter(player_count() > max_plain_side).isEmpty():
        records = _aggregate_pair_records(_pair_within_rows(sides))
    else:
        records = _prefix_filtered_records(
            materialize(sides), min_games, max_plain_side
        )
    return records.filter(col("games") >= min_games)


def groups(matches: DataFrame, min_games: int = MIN_SHARED_MATCHES) -> DataFrame:
    """Label each account that has a frequent teammate with its component's minimum id and size."""
    edges = frequent_pairs(matches, min_games).select(*_PAIR_KEYS).toDF("a", "b")
    members = materialize(connected_components(edges))
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    # Materialize the aggregate first so that AQE can split a skewed component across many tasks.
    labelled = members.join(materialize(component_stats), "component")
    return labelled.select(col("node").alias("account_id"), "group_id", "group_size")


def _prefix_filtered_records(
    sides: DataFrame, min_games: int, max_plain_side: int
) -> DataFrame:
    """Compute exact records for all pairs that can reach ``min_games``, using prefix filtering.

    Each account's ``min_games - 1`` largest oversized sides (its suffix) are excluded from
    candidate generation. A pair that shares ``min_games`` sides is still generated from the
    smallest of them, and suffix rows are then looked up for the candidates only. Accounts on an
    oversized side are therefore paired only if they repeatedly appear on oversized sides.
    """
    size = array_size("accounts")
    participants = sides.filter(size > max_plain_side).select(
        *_SIDE_KEYS,
        "start_time",
        "won",
        size.alias("size"),
        explode("accounts").alias("account_id"),
    )
    suffix = top_k(
        participants, ["account_id"], [desc("size"), *_SIDE_KEYS], min_games - 1
    )
    prefix = materialize(
        participants.join(suffix, [*_SIDE_KEYS, "account_id"], "left_anti")
    )
    unsalted_games = _pair_within_rows(sides.filter(size <= max_plain_side))
    candidates = materialize(
        _aggregate_pair_records(
            unsalted_games.unionByName(_pair_by_salted_join(prefix, max_plain_side))
        )
    )

    pair_members = candidates.select(
        *_PAIR_KEYS, explode(array(*_PAIR_KEYS)).alias("account_id")
    )
    is_account_a = col("account_id") == col("account_a")
    partner = when(is_account_a, col("account_b")).otherwise(col("account_a"))
    suffix_games = (
        pair_members.join(suffix, "account_id")
        .withColumn("account_id", partner)
        .join(participants, [*_SIDE_KEYS, "account_id"], "left_semi")
        .dropDuplicates([*_PAIR_KEYS, *_SIDE_KEYS])
    )
    return _aggregate_pair_records(
        candidates.unionByName(_to_pair_records(suffix_games))
    )


def _pair_within_rows(sides: DataFrame) -> DataFrame:
    exploded = sides.withColumn("account_a", explode("accounts"))
    return _to_pair_records(exploded.withColumn("account_b", explode("accounts")))


def _pair_by_salted_join(participants: DataFrame, rows_per_salt: int) -> DataFrame:
    """Pair each side's participants with a self-join, salted to spread large sides across tasks."""
    n_salts = ceil(col("size") / rows_per_salt)
    salted = participants.withColumns(
        {"account_a": col("account_id"), "salt": pmod(xxhash64("account_id"), n_salts)}
    )
    replicated = participants.select(
        *_SIDE_KEYS,
        col("account_id").alias("account_b"),
        explode(sequence(lit(0), n_salts - 1)).alias("salt"),
    )
    return _to_pair_records(salted.join(replicated, [*_SIDE_KEYS, "salt"]))


def _to_pair_records(pairs: DataFrame) -> DataFrame:
    """Convert each shared match to an additive record, keeping only ``account_a < account_b``."""
    return pairs.filter(col("account_a") < col("account_b")).select(
        *_PAIR_KEYS,
        lit(1).alias("games"),
        when(col("won"), 1).otherwise(0).alias("wins"),
        col("start_time").alias("last_start_time"),
    )


def _aggregate_pair_records(games: DataFrame) -> DataFrame:
    return games.groupBy(*_PAIR_KEYS).agg(
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins"),
        F.max("last_start_time").alias("last_start_time"),
    )
