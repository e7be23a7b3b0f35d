"""Ability upgrade statistics per hero, from the latest version of each detailed match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    posexplode,
    sort_array,
    when,
)

from lanewise.functions.lists import join_ids
from lanewise.functions.players import has_won, select_player_fields
from lanewise.operators.ordering import running_total, top_k
from lanewise.operators.planning import evaluate_once
from lanewise.operators.versions import latest_matches

OPENING_LENGTH = 6


def skill_openings(details: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most common sequences of each hero's first six ability upgrades."""
    upgrades = F.filter(
        _sorted_upgrades(), lambda upgrade: upgrade["ability"].isNotNull()
    )
    first_abilities = F.slice(upgrades["ability"], 1, OPENING_LENGTH)
    openings = (
        evaluate_once(
            _explode_players(details, "radiant_win"), abilities=first_abilities
        )
        .filter(array_size("abilities") == OPENING_LENGTH)
        .groupBy("hero_id", join_ids(col("abilities")).alias("opening"))
        .agg(count("*").alias("games"), count_if(has_won()).alias("wins"))
    )
    top_openings = top_k(openings, ["hero_id"], [desc("games"), "opening"], n)
    return top_openings.select("hero_id", "place", "opening", "games", "wins")


def level_timings(details: DataFrame) -> DataFrame:
    """Return the minimum, mean and exact median time at which each hero reaches each level.

    The median is computed from a histogram, so no task has to hold all player rows for a hero.
    """
    players = evaluate_once(_explode_players(details), upgrades=_sorted_upgrades())
    upgrades = players.select("*", posexplode("upgrades").alias("place", "upgrade"))
    previous_level = get("upgrades", col("place") - 1)["level"]
    histogram = (
        upgrades.filter(~col("upgrade.level").eqNullSafe(previous_level))
        .groupBy("hero_id", col("upgrade.level").alias("hero_level"), "upgrade.time")
        .count()
    )
    cumulative_counts = running_total(
        histogram, ["hero_id", "hero_level"], "time", "count"
    )
    time = col("time").cast("double")
    lower_median = F.min(when(2 * col("running") >= col("total"), time))
    upper_median = F.min(when(2 * col("running") > col("total"), time))
    return cumulative_counts.groupBy("hero_id", "hero_level").agg(
        F.sum("count").alias("n_players"),
        F.min("time").alias("fastest_time"),
        (F.sum(time * col("count")) / F.sum("count")).alias("mean_time"),
        ((lower_median + upper_median) / 2).alias("median_time"),
    )


def _explode_players(details: DataFrame, *match_columns: str) -> DataFrame:
    fields = select_player_fields("hero_id", "player_slot", "ability_upgrades")
    latest_df = latest_matches(details, *match_columns, fields)
    return latest_df.select(*match_columns, inline("players")).dropna(subset="hero_id")


def _sorted_upgrades() -> Column:
    """Return a player's upgrades with non-null level and time, sorted by (level, time, ability)."""
    upgrades = arrays_zip(
        *[f"ability_upgrades.{name}" for name in ("level", "time", "ability")]
    )
    valid_upgrades = F.filter(
        upgrades, lambda x: x["level"].isNotNull() & x["time"].isNotNull()
    )
    return sort_array(valid_upgrades)
