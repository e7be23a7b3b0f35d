"""Server cluster metrics: peak concurrency, active accounts and side balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from lanewise.functions.lists import explode_rows
from lanewise.functions.players import is_named_account
from lanewise.functions.times import start_date, utc_date
from lanewise.operators.ordering import running_total
from lanewise.operators.versions import latest_matches

BALANCE_DIMENSIONS = ("cluster", "lobby_type", "game_mode")
TRAILING_DAYS = 7
# HyperLogLog with 2**14 registers has a standard error of 0.8%.
SKETCH_PRECISION = 14


def side_balance(matches: DataFrame) -> DataFrame:
    """Compute Radiant's win rate and mean match duration over a cube of the balance dimensions.

    A dimension is ``all`` in rows that aggregate over it and ``unknown`` where it is null. Matches
    are pre-aggregated before the cube to avoid expanding every match into eight rows.
    """

    def to_label(dimension: str) -> Column:
        value = coalesce(col(dimension).cast("string"), lit("unknown"))
        return value.alias(dimension)

    pre_agg = (
        matches.dropna(subset="radiant_win")
        .groupBy(*BALANCE_DIMENSIONS)
        .agg(
            count("*").alias("matches"),
            count_if("radiant_win").alias("wins"),
            count("duration").alias("timed"),
            F.sum(col("duration").cast("double")).alias("seconds"),
        )
    )
    labelled = pre_agg.select(
        *map(to_label, BALANCE_DIMENSIONS), "matches", "wins", "timed", "seconds"
    )
    totals = labelled.cube(*BALANCE_DIMENSIONS).agg(
        F.sum("matches").alias("n_matches"),
        F.sum("wins").alias("radiant_wins"),
        (F.sum("wins") / F.sum("matches")).alias("radiant_win_rate"),
        try_divide(F.sum("seconds"), F.sum("timed")).alias("mean_duration"),
    )
    return totals.fillna("all", list(BALANCE_DIMENSIONS))


def peak_concurrency(matches: DataFrame) -> DataFrame:
    """Compute peak concurrent matches per cluster and day, and when the peak was first reached.

    Concurrency is the running total of starts minus ends, aggregated per second.
    """
    valid_matches = latest_matches(matches, "cluster", "start_time", "duration").filter(
        col("cluster").isNotNull() & (col("duration") > 0)
    )
    end_time = col("start_time") + col("duration")
    start_and_end = explode_rows(
        ("second", "change"), ("start_time", 1), (end_time, -1)
    )
    events = valid_matches.select("cluster", start_and_end)
    deltas_per_second = events.groupBy("cluster", "second").agg(
        F.sum("change").alias("net_change"),
        count_if(col("change") > 0).alias("started"),
    )
    return (
        running_total(deltas_per_second, ["cluster"], "second", "net_change")
        .filter(col("started") > 0)
        .groupBy("cluster", utc_date(col("second")).alias("start_date"))
        .agg(
            F.sum("started").alias("n_started"),
            F.max("running").alias("peak_matches"),
            max_by("second", struct("running", -col("second"))).alias("peak_time"),
        )
    )


def active_accounts(matches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week distinct accounts per cluster, for each day with activity.

    One HyperLogLog sketch is built per cluster and day. The weekly estimate merges seven sketches
    instead of rescanning the players.
    """
    participants = matches.dropna(subset="cluster").select(
        "cluster", start_date(), explode("players.account_id").alias("account_id")
    )
    daily_sketches = (
        participants.filter(is_named_account(col("account_id")))
        .groupBy("cluster", "start_date")
        .agg(
            count("*").alias("appearances"),
            hll_sketch_agg("account_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
        )
        .groupBy("cluster", date_add("start_date", "days_later").alias("start_date"))
        .agg(
            F.max(when(is_same_day, col("appearances"))).alias("appearances"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "daily_accounts"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_accounts"),
        )
        .dropna(subset="appearances")
    )
