"""Item win rates, builds and frequent itemsets from end-of-match inventories."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    array_size,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from lanewise.functions.lists import join_ids, is_first_occurrence
from lanewise.functions.players import NO_ITEM, explode_players, has_won, inventory
from lanewise.operators.heroes import filter_catalogued_heroes
from lanewise.operators.ordering import top_k
from lanewise.operators.vocabulary import UNKNOWN_INDEX, Vocabulary
from lanewise.schemas import ITEM_SLOTS
from lanewise.sources.workspace import cached, materialize, create_small_dataframe

# Inverse minimum support: an itemset is frequent if at least one basket in this many contains it.
FREQUENT_SET_ONE_IN = 500


def win_rates(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Return each catalogued item's holder, copy and win counts, with its win and hold rates."""
    counts = _count_holders(_decided_players(matches), Vocabulary.of(items))
    all_items = _item_names(items).join(counts, "item_id", "full")
    rates = all_items.fillna(0, ["holders", "copies", "wins"]).select(
        "*",
        try_divide("wins", "holders").alias("win_rate"),
        try_divide("holders", F.sum("first_slots").over(Window.partitionBy())).alias(
            "hold_rate"
        ),
    )
    return rates.dropna(subset="item_id").drop("first_slots")


def top_builds(matches: DataFrame, heroes: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most common final inventories of each hero, ignoring slot order."""
    build = join_ids(sort_array(array_remove("items", NO_ITEM)))
    has_items = (array_min("items") != NO_ITEM) | (array_max("items") != NO_ITEM)
    builds = (
        _decided_players(matches, "hero_id")
        .filter(has_items)
        .groupBy("hero_id", build.alias("build"))
        .agg(F.count("*").alias("games"), count_if("won").alias("wins"))
    )
    ranked = top_k(builds, ["hero_id"], [desc("games"), "build"], n)
    return filter_catalogued_heroes(ranked, heroes).select(
        "hero_id", "place", "build", "games", "wins"
    )


def signature_items(
    matches: DataFrame, heroes: DataFrame, items: DataFrame, n: int = 3
) -> DataFrame:
    """Return each hero's top ``n`` items, ranked by ``hold_rate`` minus ``usual_rate``.

    ``usual_rate`` is the baseline hold rate across the players of all catalogued heroes.
    """
    counts = _count_holders(
        _decided_players(matches, "hero_id"), Vocabulary.of(items), "hero_id"
    )
    counts = materialize(filter_catalogued_heroes(counts, heroes))
    n_games = F.sum("first_slots")
    total_holders = F.sum("holders").over(Window.partitionBy("item_id"))
    rates = counts.withColumns(
        {
            "hold_rate": col("holders") / n_games.over(Window.partitionBy("hero_id")),
            "usual_rate": total_holders / counts.agg(n_games).scalar(),
        }
    )
    joined = rates.join(_item_names(items), "item_id")
    ranked = top_k(
        joined, ["hero_id"], [col("usual_rate") - col("hold_rate"), "item_id"], n
    )
    return ranked.select(
        "hero_id",
        "place",
        "item_id",
        "name",
        "holders",
        "wins",
        "hold_rate",
        "usual_rate",
    )


def frequent_sets(
    matches: DataFrame, items: DataFrame, inverse_support: int = FREQUENT_SET_ONE_IN
) -> DataFrame:
    """Return the catalogued itemsets in at least ``1 / inverse_support`` of non-empty baskets.

    As in Apriori, only frequent itemsets are extended, one item at a time. A basket has at most 20
    subsets of a given size, so at most ``20 * inverse_support`` itemsets of each size are frequent,
    regardless of the input size.
    """
    vocabulary = Vocabulary.of(items)
    indices = array(*[vocabulary.index_of(col(slot)) for slot in ITEM_SLOTS])
    players = matches.select(explode_players(*ITEM_SLOTS))
    baskets = players.select(
        array_remove(array_distinct(indices), UNKNOWN_INDEX).alias("basket")
    )
    with cached(baskets):
        n_baskets = baskets.filter(array_size("basket") > 0).count()
        counts = _frequent_subsets(
            baskets, min_count=math.ceil(n_baskets / inverse_support)
        )
    rows = [
        (
            ",".join(str(vocabulary.ids[index]) for index in itemset),
            len(itemset),
            n,
            n / n_baskets,
        )
        for itemset, n in counts.items()
    ]
    schema = "item_ids string, set_size int, n_baskets long, support double"
    return create_small_dataframe(matches.sparkSession, rows, schema)


def _frequent_subsets(baskets: DataFrame, min_count: int) -> dict[tuple[int, ...], int]:
    """Count frequent itemsets, one size per pass. ``set_no`` is an index into ``itemsets``."""
    itemsets, counts = [()], {}
    candidates = baskets.select(
        "basket", lit(0).alias("set_no"), explode("basket").alias("item")
    )
    for size in range(1, len(ITEM_SLOTS) + 1):
        frequent = (
            candidates.groupBy("set_no", "item")
            .count()
            .filter(col("count") >= min_count)
        )
        extensions = []
        for set_no, item, count in frequent.collect():
            extensions.append((set_no, item, len(itemsets)))
            itemsets.append((*itemsets[set_no], item))
            counts[itemsets[-1]] = count
        # A larger frequent itemset would need at least size + 1 frequent subsets of this size.
        if len(extensions) <= size:
            break
        candidates = _extend_itemsets(candidates, extensions)
    return counts


def _extend_itemsets(
    df: DataFrame, extensions: list[tuple[int, int, int]]
) -> DataFrame:
    """Keep the frequent candidates, and extend each with every higher-index item in its basket."""
    frequent = create_small_dataframe(
        df.sparkSession, extensions, "set_no int, item int, grown_no int"
    )
    extended = df.join(broadcast(frequent), ["set_no", "item"]).select(
        "basket",
        col("grown_no").alias("set_no"),
        col("item").alias("greatest"),
        explode("basket").alias("item"),
    )
    return extended.filter(col("item") > col("greatest")).drop("greatest")


def _count_holders(
    players: DataFrame, vocabulary: Vocabulary, *group_keys: str
) -> DataFrame:
    """Count holders per item, with unknown ids as null. ``first_slots`` sums to the player count."""
    slots = players.select("*", posexplode("items").alias("place", "item_id"))
    is_first_copy = is_first_occurrence("items", "item_id", "place")
    item_id = when(vocabulary.contains(col("item_id")), col("item_id")).alias("item_id")
    return slots.groupBy(*group_keys, item_id).agg(
        count_if(col("place") == 0).alias("first_slots"),
        count_if(is_first_copy).alias("holders"),
        F.count("*").alias("copies"),
        count_if(is_first_copy & col("won")).alias("wins"),
    )


def _item_names(items: DataFrame) -> DataFrame:
    return items.select(col("id").alias("item_id"), "name")


def _decided_players(matches: DataFrame, *fields: str) -> DataFrame:
    players = matches.select(
        "radiant_win", explode_players("player_slot", *ITEM_SLOTS, *fields)
    )
    decided = players.filter(has_won().isNotNull())
    return decided.select(*fields, has_won().alias("won"), inventory().alias("items"))
