"""Data quality checks that validate stored matches against the assumptions of the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    count_distinct,
    exists,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from lanewise.functions.lists import has_duplicates, true_condition_names
from lanewise.functions.players import (
    NO_HERO,
    NO_ITEM,
    TEAM_SIZE,
    player_count,
    select_player_fields,
    side_heroes,
)
from lanewise.functions.records import is_complete
from lanewise.operators.versions import latest_matches
from lanewise.operators.vocabulary import Vocabulary
from lanewise.schemas import ITEM_SLOTS, MATCH, OPTIONAL_PLAYER_FIELDS, SUMMARY_PLAYER

_SHARED_HEADER_COLUMNS = ("match_seq_num", "start_time", "lobby_type")


def with_rule_violations(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Add ``rules``, the names of the rules that a match violates (empty for a valid match)."""
    return matches.withColumn(
        "rules", true_condition_names(_violation_conditions(Vocabulary.of(heroes)))
    )


def uncatalogued_ids(
    matches: DataFrame, heroes: DataFrame, items: DataFrame
) -> DataFrame:
    """Report uncatalogued hero and item ids, with usage counts and first and last seen times."""

    def find_unknown_ids(kind: str, ids: Column, vocabulary: Vocabulary) -> DataFrame:
        exploded = matches.select(
            lit(kind).alias("kind"), explode(ids).alias("id"), "match_id", "start_time"
        )
        return exploded.filter(~vocabulary.contains(col("id")))

    item_ids = concat(*[f"players.{slot}" for slot in ITEM_SLOTS])
    unknown_heroes = find_unknown_ids(
        "hero", col("players.hero_id"), Vocabulary.of(heroes, NO_HERO)
    )
    unknown_items = find_unknown_ids("item", item_ids, Vocabulary.of(items, NO_ITEM))
    return (
        unknown_heroes.unionByName(unknown_items)
        .groupBy("kind", "id")
        .agg(
            F.count("*").alias("n_uses"),
            count_distinct("match_id").alias("n_matches"),
            F.min("start_time").alias("first_start_time"),
            F.max("start_time").alias("last_start_time"),
        )
    )


def summary_mismatches(summaries: DataFrame, matches: DataFrame) -> DataFrame:
    """Find matches whose latest summary and latest full record differ in header or players.

    Players are compared as multisets of account, slot and hero, using null-safe equality.
    """

    def normalize(df: DataFrame, alias: str) -> DataFrame:
        players = coalesce(
            sort_array(select_player_fields(*SUMMARY_PLAYER.names)), array()
        )
        record = struct(
            struct(*_SHARED_HEADER_COLUMNS).alias("header"), players.alias("seats")
        )
        return latest_matches(df, record.alias(alias)).drop("fetched_at")

    joined = normalize(summaries, "summary").join(
        normalize(matches, "archive"), "match_id"
    )
    return joined.filter(col("summary") != col("archive")).select(
        "match_id",
        (col("summary.header") != col("archive.header")).alias("header_differs"),
        _multiset_difference_size("summary.seats", "archive.seats").alias(
            "only_in_summary"
        ),
        _multiset_difference_size("archive.seats", "summary.seats").alias(
            "only_in_archive"
        ),
    )


def _violation_conditions(heroes: Vocabulary) -> dict[str, Column]:
    """Map each rule name to its violation condition. A null condition is not a violation."""
    header_schema = StructType([field for field in MATCH if field.name != "players"])
    players_schema = StructType([MATCH["players"]])
    has_players = player_count() > 0
    n_radiant, n_dire = map(array_size, side_heroes())
    hero_ids = col("players.hero_id")
    return {
        "no_outcome": col("radiant_win").isNull(),
        "null_match_field": ~is_complete(header_schema, optional={"radiant_win"}),
        "no_players": ~has_players,
        "null_player_field": has_players
        & ~is_complete(players_schema, OPTIONAL_PLAYER_FIELDS),
        "not_five_a_side": has_players
        & ((n_radiant != TEAM_SIZE) | (n_dire != TEAM_SIZE)),
        "repeated_slot": has_duplicates(col("players.player_slot")),
        "repeated_hero": has_duplicates(array_remove(hero_ids, NO_HERO)),
        "unknown_hero": exists(
            hero_ids, lambda hero: hero.isNotNull() & ~heroes.contains(hero)
        ),
    }


def _multiset_difference_size(left_col: str, right_col: str) -> Column:
    """Return the size of the multiset difference ``left_col - right_col``, like ``EXCEPT ALL``."""

    def count(array_col: str, value: Column) -> Column:
        return array_size(array_col) - array_size(array_remove(array_col, value))

    def add_excess(acc: Column, value: Column) -> Column:
        return acc + greatest(count(left_col, value) - count(right_col, value), lit(0))

    return aggregate(array_distinct(left_col), lit(0).cast("long"), add_excess)
