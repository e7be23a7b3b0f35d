"""Sides, outcomes and lineups, computed from the nested ``players`` array of a match row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    transform,
)

from lanewise.functions.lists import explode_rows, array_sum
from lanewise.schemas import ITEM_SLOTS

# Sentinel and boundary values in the source match data.
FIRST_DIRE_SLOT = 128
ANONYMOUS_ACCOUNT = 4294967295
NO_HERO = 0
NO_ITEM = 0
NO_LEAGUE = 0
NO_TEAM = 0

TEAM_SIZE = 5

# Player performance statistics. The three extra ones are missing from older records.
ROLE_STATS = ("kills", "assists", "deaths", "gold_per_min", "last_hits", "xp_per_min")
EXTRA_ROLE_STATS = ("gold", "tower_damage", "hero_damage")


def select_player_fields(*fields: str) -> Column:
    """Project the ``players`` array to ``fields``; a null player becomes a struct of nulls.

    Spark reads the whole player struct as soon as two fields of an exploded player are used.
    Zipping one array per field preserves nested column pruning in the Parquet scan.
    """
    return arrays_zip(*[f"players.{field}" for field in fields]).alias("players")


def explode_players(*fields: str) -> Column:
    """Explode ``players`` into one row per player, with ``fields`` as columns."""
    return inline(select_player_fields(*fields))


def player_count() -> Column:
    """Return the size of ``players``, or 0 if null, reading only one nested field."""
    return coalesce(array_size("players.player_slot"), lit(0))


def is_radiant() -> Column:
    """Check whether an exploded player is on Radiant; null if the slot is null."""
    return col("player_slot") < FIRST_DIRE_SLOT


def has_won() -> Column:
    """Check whether an exploded player's side won; null if the slot or outcome is null."""
    return col("radiant_win") == is_radiant()


def is_named_account(account_id: Column) -> Column:
    """Check that an account id is neither null (a bot) nor the shared anonymous id."""
    return account_id.isNotNull() & (account_id != ANONYMOUS_ACCOUNT)


def inventory() -> Column:
    """Return an exploded player's six item slots as an array."""
    return array(*ITEM_SLOTS)


def side_values(field: str, radiant: bool) -> Column:
    """Return ``field`` for every player on one side of a match, including nulls and duplicates."""
    side_players = F.filter(
        select_player_fields("player_slot", field),
        lambda player: (player["player_slot"] < FIRST_DIRE_SLOT) == radiant,
    )
    return side_players[field]


def side_heroes() -> tuple[Column, Column]:
    """Return each side's ``hero_id`` values as the columns ``radiant`` and ``dire``."""
    return (
        side_values("hero_id", radiant=True).alias("radiant"),
        side_values("hero_id", radiant=False).alias("dire"),
    )


def has_both_sides() -> Column:
    """Check whether a match has at least one player on each side."""
    slots = col("players.player_slot")
    return (array_min(slots) < FIRST_DIRE_SLOT) & (array_max(slots) >= FIRST_DIRE_SLOT)


def side_accounts() -> tuple[Column, Column]:
    """Return each side's distinct named accounts as the columns ``radiant`` and ``dire``.

    An account that appears more than once is assigned to the side of its lowest slot.
    """
    radiant = array_distinct(
        F.filter(side_values("account_id", radiant=True), is_named_account)
    )
    dire = F.filter(side_values("account_id", radiant=False), is_named_account)
    return radiant.alias("radiant"), array_except(dire, radiant).alias("dire")


def explode_sides(name: str) -> Column:
    """Unpivot the columns ``radiant`` and ``dire`` into rows of (is_radiant, ``name``)."""
    return explode_rows(("is_radiant", name), (True, "radiant"), (False, "dire"))


def side_won() -> Column:
    """Check whether the side in a row from :func:`explode_sides` won; null if the outcome is null."""
    return col("radiant_win") == col("is_radiant")


def upgrade_count() -> Column:
    """Count the ability upgrades of all players in a detailed match; null arrays count as 0."""
    per_player = transform("players.ability_upgrades", array_size)
    return coalesce(array_sum(per_player), lit(0))
