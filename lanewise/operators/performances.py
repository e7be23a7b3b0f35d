"""Individual player performances: one row per player per stored match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from lanewise.functions.players import explode_players, has_won, is_radiant
from lanewise.operators.heroes import stat_histograms
from lanewise.schemas import PLAYER
from lanewise.sources.workspace import broadcast_if_small

# Maps each percentile column to the statistic it ranks.
PERCENTILES = {"gold_percentile": "gold_per_min", "xp_percentile": "xp_per_min"}


def outcomes(matches: DataFrame) -> DataFrame:
    """Return each player's fields, along with their side and whether they won."""
    players = matches.select("match_id", "start_time", "radiant_win", inline("players"))
    return players.select(
        "match_id",
        "start_time",
        is_radiant().alias("is_radiant"),
        has_won().alias("winner"),
        *PLAYER.names,
    )


def percentiles(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute each performance's exact percentiles (fraction at or below it) for the same hero.

    Percentiles are looked up in a per-hero histogram. Player rows are never sorted, and are not
    shuffled as long as the histogram is small enough to broadcast.
    """
    stats = list(PERCENTILES.values())
    players = matches.select(
        "match_id", explode_players("player_slot", "hero_id", *stats)
    )
    players = players.dropna(subset=stats)
    cdf = broadcast_if_small(
        stat_histograms(players, heroes, stats).select(
            "hero_id", "stat", "value", (col("running") / col("total")).alias("share")
        )
    )
    ranked = players
    for percentile_col, stat in PERCENTILES.items():
        lookup = cdf.filter(col("stat") == stat).select(
            "hero_id", col("value").alias(stat), col("share").alias(percentile_col)
        )
        ranked = ranked.join(lookup, ["hero_id", stat])
    return ranked.select(*players.columns, *PERCENTILES)
