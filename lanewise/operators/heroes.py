"""Hero pick rates, win rates and performance statistics.

Every stored row is counted, including duplicates. Players are aggregated per hero before the
catalogue join, so a very popular hero never skews a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    inline,
    inline_outer,
    least,
    lit,
    rank,
    stddev_samp,
    struct,
    when,
)

from lanewise.functions.numbers import floor_div
from lanewise.functions.players import ROLE_STATS, explode_players, has_won, is_radiant
from lanewise.functions.times import MINUTE, week_start
from lanewise.operators.ordering import running_total, top_k
from lanewise.sources.workspace import materialize

DURATION_BAND_MINUTES = 10
LONG_MATCH_MINUTES = 60
QUANTILE_PERCENTS = (10, 50, 90, 99)


def hero_names(heroes: DataFrame) -> DataFrame:
    """Return the hero catalogue as ``hero_id`` and ``localized_name``."""
    return heroes.select(col("id").alias("hero_id"), "localized_name")


def filter_catalogued_heroes(df: DataFrame, heroes: DataFrame) -> DataFrame:
    """Keep the rows whose ``hero_id`` is in the catalogue."""
    return df.join(hero_names(heroes), "hero_id", "left_semi")


def with_pick_shares(
    counts: DataFrame, heroes: DataFrame, *group_keys: str
) -> DataFrame:
    """Filter ``counts`` to catalogued heroes and add ``localized_name`` and ``percent``.

    The denominator is the group's total ``picks``, including those of unknown heroes. A group in
    which only unknown heroes were picked keeps one row, with a null ``hero_id``.
    """
    joined = counts.join(
        hero_names(heroes).withColumn("known", lit(True)), "hero_id", "left"
    )
    fields = [
        column for column in joined.columns if column not in [*group_keys, "known"]
    ]
    totals = joined.groupBy(*group_keys).agg(
        F.sum("picks").alias("all_picks"),
        # The list is bounded: at most one entry per catalogued hero.
        collect_list(when(col("known"), struct(*fields))).alias("heroes"),
    )
    shares = totals.select(*group_keys, "all_picks", inline_outer("heroes"))
    return shares.withColumn("percent", 100 * col("picks") / col("all_picks")).drop(
        "all_picks"
    )


def most_played(matches: DataFrame, heroes: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most-picked heroes in descending order, with their share of all picks."""
    shares = with_pick_shares(_count_picks(matches), heroes).dropna(subset="hero_id")
    ranked = shares.orderBy(desc("picks"), "hero_id").limit(n)
    return ranked.select("hero_id", "localized_name", "picks", "percent")


def most_played_by_cluster(
    matches: DataFrame, heroes: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most-picked heroes of each server cluster, with their share of its picks."""
    counts = _count_picks(matches.dropna(subset="cluster"), "cluster")
    shares = with_pick_shares(counts, heroes, "cluster").dropna(subset="hero_id")
    ranked = top_k(shares, ["cluster"], [desc("picks"), "hero_id"], n)
    return ranked.select(
        "cluster", "place", "hero_id", "localized_name", "picks", "percent"
    )


def weekly_trends(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return each picked hero's weekly pick share and rank, with its share in the previous week.

    ``previous_percent`` is 0 if the hero was not picked that week, and null if there were no picks.
    """
    shares = with_pick_shares(_count_picks(matches, week_start()), heroes, "week_start")
    # Emit each share for both its own week and the next, so the matches are scanned only once.
    exploded = shares.withColumn("is_previous", explode(array(lit(False), lit(True))))
    is_previous = col("is_previous")
    week = date_add("week_start", when(is_previous, 7).otherwise(0))
    paired = exploded.groupBy(week.alias("week_start"), "hero_id").agg(
        F.max(when(~is_previous, col("picks"))).alias("picks"),
        F.max(when(~is_previous, col("percent"))).alias("percent"),
        F.max(when(is_previous, col("percent"))).alias("previous"),
        F.max(is_previous).alias("has_previous"),
    )
    week_window = Window.partitionBy("week_start")
    previous = when(
        F.max("has_previous").over(week_window), coalesce("previous", lit(0.0))
    )
    return paired.select(
        "week_start",
        "hero_id",
        "picks",
        "percent",
        rank().over(week_window.orderBy(desc_nulls_last("picks"))).alias("pick_rank"),
        previous.alias("previous_percent"),
    ).dropna(subset="picks")


def win_rates(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return every catalogued hero's pick count and its win rate, overall and on each side."""
    players = matches.select("radiant_win", explode_players("hero_id", "player_slot"))
    win_flag = has_won().cast("int")
    totals = players.groupBy("hero_id").agg(
        count("*").alias("picks"),
        count(win_flag).alias("decided"),
        F.sum(win_flag).alias("wins"),
        avg(win_flag).alias("win_rate"),
        avg(when(is_radiant(), win_flag)).alias("radiant_win_rate"),
        avg(when(~is_radiant(), win_flag)).alias("dire_win_rate"),
    )
    all_heroes = hero_names(heroes).join(totals, "hero_id", "left")
    return all_heroes.fillna(0, ["picks", "decided", "wins"])


def win_rates_by_duration(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return each hero's win rate per ten-minute duration bucket, with its overall win rate."""
    bucket = (
        floor_div(col("duration"), DURATION_BAND_MINUTES * MINUTE)
        * DURATION_BAND_MINUTES
    )
    players = matches.filter(col("duration") >= 0).select(
        "radiant_win",
        least(bucket, lit(LONG_MATCH_MINUTES)).cast("int").alias("from_minute"),
        explode_players("hero_id", "player_slot"),
    )
    totals = (
        players.filter(has_won().isNotNull())
        .groupBy("hero_id", "from_minute")
        .agg(count("*").alias("games"), count_if(has_won()).alias("wins"))
    )
    hero_window = Window.partitionBy("hero_id")
    return filter_catalogued_heroes(totals, heroes).select(
        "*",
        (col("wins") / col("games")).alias("win_rate"),
        (F.sum("wins").over(hero_window) / F.sum("games").over(hero_window)).alias(
            "overall_rate"
        ),
    )


def stat_profiles(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Summarise each role statistic per hero: range, mean, stddev, and winner and loser means."""

    def summarise_stat(stat: str) -> Column:
        return struct(
            lit(stat).alias("stat"),
            count(stat).alias("n_values"),
            F.min(stat).alias("min_value"),
            F.max(stat).alias("max_value"),
            avg(stat).alias("mean_value"),
            stddev_samp(stat).alias("std_dev"),
            avg(when(col("won"), col(stat))).alias("winner_mean"),
            avg(when(~col("won"), col(stat))).alias("loser_mean"),
        )

    players = matches.select(
        "radiant_win", explode_players("hero_id", "player_slot", *ROLE_STATS)
    )
    # Aggregate all statistics in wide format, so only their summaries are exploded into rows.
    profiles = array(*map(summarise_stat, ROLE_STATS)).alias("profiles")
    wide_df = players.withColumn("won", has_won()).groupBy("hero_id").agg(profiles)
    long_df = filter_catalogued_heroes(wide_df, heroes).select(
        "hero_id", inline("profiles")
    )
    return long_df.filter(col("n_values") > 0)


def stat_histograms(
    players: DataFrame, heroes: DataFrame, stats: Sequence[str]
) -> DataFrame:
    """Return the ``running`` and ``total`` counts per catalogued hero, ``stat`` and ``value``."""
    values = players.unpivot("hero_id", list(stats), "stat", "value").dropna(
        subset="value"
    )
    histograms = filter_catalogued_heroes(
        values.groupBy("hero_id", "stat", "value").count(), heroes
    )
    # The running total reads its input twice, so materialize it to avoid rescanning the players.
    return running_total(materialize(histograms), ["hero_id", "stat"], "value", "count")


def stat_quantiles(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return benchmark quantiles of each role statistic per hero.

    The statistics are small integers, so histograms are cheaper than quantile sketches and give
    exact results.
    """
    players = matches.select(explode_players("hero_id", *ROLE_STATS))

    def quantile(percent: int) -> Column:
        meets_threshold = 100 * col("running") >= percent * col("total")
        return F.min(when(meets_threshold, col("value"))).alias(f"p{percent}")

    return (
        stat_histograms(players, heroes, ROLE_STATS)
        .groupBy("hero_id", "stat")
        .agg(F.max("total").alias("n_values"), *map(quantile, QUANTILE_PERCENTS))
    )


def _count_picks(matches: DataFrame, *group_keys: Column | str) -> DataFrame:
    picks = matches.select(*group_keys, explode("players.hero_id").alias("hero_id"))
    return picks.groupBy(*picks.columns).agg(count("*").alias("picks"))
