"""Match outcome statistics, computed from the latest version of each decided match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    explode,
    getbit,
    lit,
    map_from_arrays,
    sequence,
    try_divide,
)

from lanewise.functions.lists import explode_rows
from lanewise.functions.players import has_both_sides, side_values, side_won
from lanewise.operators.versions import latest_matches

# A leaver status at or above this value means that the player left and did not reconnect.
MIN_ABANDON_STATUS = 2
# Number of buildings of each type per side. The status bitmask has one bit per building.
BUILDINGS = {"tower": 11, "barracks": 6}


def leaver_records(matches: DataFrame) -> DataFrame:
    """Return team win rate and mean match duration by the number of leavers on each side."""

    def count_leavers(radiant: bool) -> Column:
        statuses = side_values("leaver_status", radiant)
        return array_size(
            F.filter(statuses, lambda status: status >= MIN_ABANDON_STATUS)
        )

    latest = latest_matches(
        matches,
        "radiant_win",
        "duration",
        has_both_sides().alias("is_contested"),
        count_leavers(radiant=True).alias("radiant"),
        count_leavers(radiant=False).alias("dire"),
    )
    columns = ("is_radiant", "own_leavers", "opposing_leavers")
    return (
        latest.filter(col("is_contested") & col("radiant_win").isNotNull())
        .select(
            "*",
            explode_rows(
                columns, (True, "radiant", "dire"), (False, "dire", "radiant")
            ),
        )
        .groupBy("own_leavers", "opposing_leavers")
        .agg(
            count("*").alias("teams"),
            count_if(side_won()).alias("wins"),
            avg(side_won().cast("int")).alias("win_rate"),
            avg("duration").alias("mean_duration"),
        )
    )


def building_records(matches: DataFrame) -> DataFrame:
    """Return each building's survival rate and its side's win rate when standing or destroyed.

    Matches are aggregated by status bitmask first, so only the distinct bitmasks are decoded.
    """
    statuses = [
        (lit(building), side == "radiant", f"{building}_status_{side}")
        for building in BUILDINGS
        for side in ("radiant", "dire")
    ]
    latest = latest_matches(matches, "radiant_win", *[field for *_, field in statuses])
    status_counts = (
        latest.select(
            "radiant_win", explode_rows(("building", "is_radiant", "status"), *statuses)
        )
        .dropna()
        .groupBy("building", "is_radiant", "status")
        .agg(count("*").alias("games"), count_if(side_won()).alias("wins"))
    )
    buildings_per_side = map_from_arrays(
        lit(list(BUILDINGS)), lit(list(BUILDINGS.values()))
    )
    bit_positions = sequence(lit(0), buildings_per_side[col("building")] - 1)
    standing_flag = getbit("status", "position")

    def win_rate(weight: Column) -> Column:
        return try_divide(F.sum(weight * col("wins")), F.sum(weight * col("games")))

    return (
        status_counts.withColumn("position", explode(bit_positions))
        .groupBy("building", "is_radiant", "position")
        .agg(
            F.sum("games").alias("n_matches"),
            (F.sum(standing_flag * col("games")) / F.sum("games")).alias(
                "survival_rate"
            ),
            win_rate(standing_flag).alias("win_rate_if_standing"),
            win_rate(1 - standing_flag).alias("win_rate_if_fallen"),
        )
    )
