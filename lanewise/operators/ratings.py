"""Account Elo ratings, updated in weekly batches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, coalesce, col, explode, lit, when

from lanewise.functions.players import explode_sides, side_accounts, side_won
from lanewise.functions.times import week_start
from lanewise.operators.versions import latest_matches
from lanewise.sources.workspace import materialize, create_small_dataframe, split_by

# Standard Elo constants: the initial rating, the maximum change per match, and the rating
# difference at which a side is ten times as likely to win as to lose.
INITIAL_RATING = 1500.0
K_FACTOR = 32.0
ELO_SCALE = 400.0


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute ``games`` and the final ``rating`` for each account that has faced a named account.

    A side's rating is the mean rating of its accounts at the start of the week, so all matches in a
    week are rated in one batch. Each week's ratings are materialized before the next iteration.
    """
    latest = latest_matches(matches, week_start(), "radiant_win", *side_accounts())
    eligible_matches = latest.filter(
        col("radiant_win").isNotNull()
        & (array_size("radiant") > 0)
        & (array_size("dire") > 0)
    )
    participants = eligible_matches.select("*", explode_sides("accounts")).select(
        "week_start",
        "match_id",
        side_won().alias("won"),
        explode("accounts").alias("account_id"),
    )
    ratings = create_small_dataframe(
        matches.sparkSession, [], "account_id long, games long, gain double"
    )
    for weekly_batch in split_by(participants, "week_start").values():
        ratings = materialize(
            ratings.unionByName(_rating_deltas(weekly_batch, ratings))
            .groupBy("account_id")
            .agg(F.sum("games").alias("games"), F.sum("gain").alias("gain"))
        )
    return ratings.select(
        "account_id", "games", (INITIAL_RATING + col("gain")).alias("rating")
    )


def _rating_deltas(participants: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute one week's rating delta per participant. AQE handles skew from hot accounts."""

    def mean_side_gain(is_on_side: Column) -> Column:
        prior_gain = when(is_on_side, coalesce("gain", lit(0.0)))
        return avg(prior_gain).over(Window.partitionBy("match_id"))

    won = col("won")
    rating_diff = mean_side_gain(won) - mean_side_gain(~won)
    delta = K_FACTOR / (1 + F.pow(10.0, rating_diff / ELO_SCALE))
    return participants.join(ratings, "account_id", "left").select(
        "account_id",
        lit(1).alias("games"),
        when(won, delta).otherwise(-delta).alias("gain"),
    )
