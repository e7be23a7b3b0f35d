"""League standings of registered teams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from lanewise.functions.players import NO_LEAGUE, NO_TEAM, explode_sides, side_won
from lanewise.operators.versions import latest_matches


def standings(summaries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each team's record and rank per league, ranked by most wins, then fewest losses.

    Summaries provide the teams; full matches provide the league and outcome. Ranks are computed
    over a league's distinct win-loss records, which are few even with many teams. Ties share a rank.
    """
    results = latest_matches(matches, "leagueid", "radiant_win").filter(
        col("radiant_win").isNotNull() & (col("leagueid") != NO_LEAGUE)
    )
    match_teams = latest_matches(
        summaries,
        col("radiant_team_id").alias("radiant"),
        col("dire_team_id").alias("dire"),
    )
    won = side_won()
    team_records = (
        results.join(match_teams, "match_id")
        .select("leagueid", "radiant_win", explode_sides("team_id"))
        .filter(col("team_id") != NO_TEAM)
        .groupBy("leagueid", "team_id")
        .agg(count_if(won).alias("wins"), count_if(~won).alias("losses"))
    )
    keys = ["leagueid", "wins", "losses"]
    rank_window = Window.partitionBy("leagueid").orderBy(desc("wins"), "losses")
    teams_ahead = F.sum("count").over(rank_window) - col("count")
    ranks = (
        team_records.groupBy(*keys)
        .count()
        .withColumn("place", (teams_ahead + 1).cast("int"))
    )
    return team_records.join(ranks, keys).select(
        "leagueid",
        "team_id",
        (col("wins") + col("losses")).alias("games"),
        "wins",
        "losses",
        "place",
    )
