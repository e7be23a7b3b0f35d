"""Match lineups, either per row (drafts) or aggregated across a match's duplicate rows (pooled).

A pooled lineup is stored as a count per hero, so its size depends on the number of distinct heroes
rather than the number of duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    array_size,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from lanewise.functions.lists import explode_rows, array_sum
from lanewise.functions.players import has_both_sides, player_count, side_heroes
from lanewise.operators.planning import ensure_parallelism
from lanewise.operators.versions import latest_matches
from lanewise.sources.workspace import broadcast_if_small

MAX_COLLECTED_ROWS = 100

_TEAM_COLUMNS = ("winners", "losers")


def drafts(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the ``radiant`` and ``dire`` hero lists from rows with both sides."""
    return matches.filter(has_both_sides()).select(*columns, *side_heroes())


def latest_drafts(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return :func:`drafts`, with ``match_id``, for the latest version of each match."""
    latest = latest_matches(matches, *columns, *side_heroes()).drop("fetched_at")
    return latest.filter((array_size("radiant") > 0) & (array_size("dire") > 0))


def decided_drafts(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest drafts with a non-null ``radiant_win``."""
    return latest_drafts(matches, "radiant_win", *columns).dropna(subset="radiant_win")


def pooled_matchups(matches: DataFrame, both_sides: bool = False) -> DataFrame:
    """Return one row per decided match, with ``winners`` and ``losers`` as (hero_id, count) arrays.

    Players without a hero are counted under a null id. A side without players has an empty array,
    unless ``both_sides`` excludes such matches. The sides are built within each row, so about one
    row per match is shuffled. A first pass over the ids finds hot keys (matches with too many rows
    to collect), whose rows are pre-aggregated per hero on the map side.
    """
    decided = matches.dropna(subset=["match_id", "radiant_win"])
    radiant_won, (radiant, dire) = col("radiant_win"), side_heroes()
    versions = decided.filter(player_count() > 0).select(
        "match_id",
        when(radiant_won, radiant).otherwise(dire).alias("winners"),
        when(radiant_won, dire).otherwise(radiant).alias("losers"),
        lit(1).alias("count"),
    )
    row_counts = decided.groupBy("match_id").count()
    hot_keys = broadcast_if_small(row_counts.filter(col("count") > MAX_COLLECTED_ROWS))
    if hot_keys.isEmpty():
        versions = ensure_parallelism(versions, "match_id")
    else:
        preaggregated = _explode_hero_counts(
            versions.join(hot_keys, "match_id", "left_semi")
        )
        versions = versions.join(hot_keys, "match_id", "left_anti").unionByName(
            preaggregated
        )
    pooled = versions.groupBy("match_id").agg(
        collect_list(struct(*_TEAM_COLUMNS, "count")).alias("versions"),
        least(*[F.max(array_size(team)) for team in _TEAM_COLUMNS]).alias(
            "smaller_side"
        ),
    )

    def count_heroes(team: str) -> Column:
        entries = transform(
            "versions", lambda row: _to_hero_counts(row[team], row["count"])
        )
        return _sum_counts_by_hero(flatten(entries)).alias(team)

    filtered = pooled.filter(col("smaller_side") > 0) if both_sides else pooled
    return filtered.select("match_id", *map(count_heroes, _TEAM_COLUMNS))


def paired_lineups(matches: DataFrame, radiant_wins_only: bool = False) -> DataFrame:
    """Return the pooled matchups that have players on both sides."""
    filtered = matches.filter("radiant_win") if radiant_wins_only else matches
    return pooled_matchups(filtered, both_sides=True)


def radiant_win_lineups(matches: DataFrame) -> DataFrame:
    """Return ``winner_team`` and ``loser_team``, each a :func:`hero_list`, per Radiant win."""
    return paired_lineups(matches, radiant_wins_only=True).select(
        "match_id",
        hero_list("winners").alias("winner_team"),
        hero_list("losers").alias("loser_team"),
    )


def labelled_teams(matches: DataFrame) -> DataFrame:
    """Return one row per match and non-empty pooled ``team``, labelled 1 (win) or 0 (loss)."""
    sides = explode_rows(("label", "team"), (1, "winners"), (0, "losers"))
    return (
        pooled_matchups(matches)
        .select("match_id", sides)
        .filter(array_size("team") > 0)
    )


def to_pooled_team(heroes: str) -> Column:
    """Convert an array of hero ids to a pooled team of (hero_id, count) entries."""
    return _sum_counts_by_hero(_to_hero_counts(col(heroes), lit(1)))


def hero_list(team: str) -> Column:
    """Expand a pooled team to its non-null hero ids in ascending order, repeated by their counts."""
    entries = sort_array(F.filter(team, lambda entry: entry["hero_id"].isNotNull()))
    return flatten(
        transform(entries, lambda x: array_repeat(x["hero_id"], x["count"].cast("int")))
    )


def team_size(team: str) -> Column:
    """Return the number of players in a pooled team."""
    return aggregate(
        team, lit(0).cast("long"), lambda total, entry: total + entry["count"]
    )


def _explode_hero_counts(versions: DataFrame) -> DataFrame:
    """Aggregate to one row per match, side and hero with its ``count``, keeping the same columns."""
    sides = explode_rows(("won", "team"), (True, "winners"), (False, "losers"))
    players = versions.select("match_id", sides).withColumn("hero_id", explode("team"))
    counts = players.groupBy("match_id", "won", "hero_id").count()
    win_flag = col("won").cast("int")
    winners, losers = (
        array_repeat("hero_id", repeats) for repeats in (win_flag, 1 - win_flag)
    )
    return counts.select(
        "match_id", winners.alias("winners"), losers.alias("losers"), "count"
    )


def _to_hero_counts(heroes: Column, count: Column) -> Column:
    return transform(
        heroes, lambda hero: struct(hero.alias("hero_id"), count.alias("count"))
    )


def _sum_counts_by_hero(entries: Column) -> Column:
    """Sum an array of (hero_id, count) entries into one entry per hero."""

    def sum_entries(entries: Column) -> Column:
        def sum_for_hero(hero: Column) -> Column:
            hero_entries = F.filter(
                entries, lambda entry: entry["hero_id"].eqNullSafe(hero)
            )
            return struct(
                hero.alias("hero_id"), array_sum(hero_entries["count"]).alias("count")
            )

        return transform(array_distinct(entries["hero_id"]), sum_for_hero)

    # Wrap the entries in a single-element array so they are evaluated once, not once per hero.
    return transform(array(entries), sum_entries)[0]
