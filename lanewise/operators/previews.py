"""Point-in-time features: each side's record as of match start, without data leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from lanewise.functions.lists import explode_rows
from lanewise.functions.players import (
    NO_HERO,
    has_won,
    is_named_account,
    is_radiant,
    select_player_fields,
)
from lanewise.operators.ordering import with_range_slices, running_sums
from lanewise.operators.versions import latest_matches
from lanewise.session import shuffle_partitions
from lanewise.sources.workspace import broadcast_if_small, materialize


def prematch_team_records(matches: DataFrame) -> DataFrame:
    """Sum the named accounts' prior games, wins and same-hero games per match and side.

    Prior games are those with a known outcome that ended before the match started. Each participant
    adds a start and an end event to their account's timeline, and cumulative sums are read at each
    start, which avoids a self-join. Hot accounts are range-partitioned across many tasks; every
    other account is a single slice, which is shuffled once and needs no offset.
    """
    participants = materialize(_match_participants(matches))
    hot_accounts = broadcast_if_small(_find_hot_accounts(participants))
    # On tied timestamps starts sort before ends, so only games that ended strictly earlier count.
    order = ["time", "is_end", "match_id"]
    hot_events = _start_end_events(
        participants.join(hot_accounts, "account_id", "left_semi")
    )
    other_events = _start_end_events(
        participants.join(hot_accounts, "account_id", "left_anti")
    )
    sliced = materialize(with_range_slices(hot_events, "account_id", order))
    timeline = sliced.unionByName(other_events.withColumn("slice", lit(0)))

    is_decided_game = col("is_end") & col("won").isNotNull()
    account_records = running_sums(
        sliced,
        ["account_id"],
        order,
        onto=timeline,
        prior_games=is_decided_game.cast("int"),
        prior_wins=(is_decided_game & col("won")).cast("int"),
    )
    hero_game_flag = (is_decided_game & (col("hero_id") != NO_HERO)).cast("int")
    hero_keys = ["account_id", "hero_id"]
    records = running_sums(
        sliced, hero_keys, order, onto=account_records, hero_games=hero_game_flag
    )
    totals = [
        F.sum(name).alias(name) for name in ("prior_games", "prior_wins", "hero_games")
    ]
    by_side = records.filter(~col("is_end")).groupBy("match_id", "is_radiant")
    return by_side.agg(count("*").alias("n_accounts"), *totals)


def _find_hot_accounts(participants: DataFrame) -> DataFrame:
    """Find accounts that would fill over half a shuffle partition (at most two per partition)."""
    threshold = participants.count() / (
        2 * shuffle_partitions(participants.sparkSession)
    )
    return (
        participants.groupBy("account_id")
        .count()
        .filter(col("count") > threshold)
        .drop("count")
    )


def _start_end_events(participants: DataFrame) -> DataFrame:
    """Explode each participant row into a start event and an end event."""
    events = explode_rows(("time", "is_end"), ("start_time", False), ("end_time", True))
    return participants.select("*", events).drop("start_time", "end_time")


def _match_participants(matches: DataFrame) -> DataFrame:
    """Return one row per match and named account, keeping the lowest slot, then lowest hero id."""

    def is_valid_player(player: Column) -> Column:
        return (
            is_named_account(player["account_id"]) & player["player_slot"].isNotNull()
        )

    def to_sort_key(player: Column) -> Column:
        hero = coalesce(player["hero_id"], lit(NO_HERO)).alias("hero_id")
        key_cols = [
            player[field].alias(field) for field in ("account_id", "player_slot")
        ]
        return struct(*key_cols, player["hero_id"].isNull().alias("lacks_hero"), hero)

    players = F.filter(
        select_player_fields("account_id", "player_slot", "hero_id"), is_valid_player
    )
    latest = latest_matches(
        matches,
        "start_time",
        (col("start_time") + greatest("duration", lit(0))).alias("end_time"),
        "radiant_win",
        sort_array(transform(players, to_sort_key)).alias("entries"),
    )

    def is_first_for_account(entry: Column, index: Column) -> Column:
        return ~entry["account_id"].eqNullSafe(get("entries", index - 1)["account_id"])

    return latest.select("*", inline(F.filter("entries", is_first_for_account))).select(
        "account_id",
        "hero_id",
        "match_id",
        "start_time",
        "end_time",
        is_radiant().alias("is_radiant"),
        has_won().alias("won"),
    )
