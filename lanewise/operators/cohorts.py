"""Weekly cohort retention, with accounts grouped by their first active week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    when,
)

from lanewise.functions.players import is_named_account
from lanewise.functions.times import week_start
from lanewise.operators.versions import latest_matches
from lanewise.sources.workspace import materialize


def retention(matches: DataFrame) -> DataFrame:
    """Count each cohort's active and remaining (active then or later) accounts per observed week.

    Each account is aggregated to its set of weeks, bounded by the date range, not its match count.
    """
    accounts = F.filter("players.account_id", is_named_account).alias("accounts")
    # Keep matches without accounts under a null account_id so their weeks appear in the output.
    activity = (
        latest_matches(matches, week_start(), accounts)
        .select("week_start", explode_outer("accounts").alias("account_id"))
        .groupBy("account_id")
        .agg(collect_set("week_start").alias("weeks"))
    )
    cohort_week = when(col("account_id").isNotNull(), array_min("weeks")).alias(
        "cohort_week"
    )
    counts = materialize(
        activity.select(cohort_week, "weeks", explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(
            count("*").alias("active_accounts"),
            count_if(col("week") == array_max("weeks")).alias("leaving"),
        )
    )
    all_weeks = counts.agg(collect_set("week")).scalar().alias("weeks")
    cohorts = counts.select("cohort_week").distinct().select("*", all_weeks)
    date_spine = cohorts.select("cohort_week", explode("weeks").alias("week"))
    dense_counts = date_spine.filter(col("week") >= col("cohort_week")).join(
        counts, ["cohort_week", "week"], "left"
    )
    cohort_window = Window.partitionBy("cohort_week")
    cohort_size = F.sum("leaving").over(cohort_window)
    return dense_counts.fillna(0).select(
        "cohort_week",
        (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_size.alias("cohort_size"),
        "active_accounts",
        F.sum("leaving")
        .over(cohort_window.orderBy(desc("week")))
        .alias("remaining_accounts"),
        (col("active_accounts") / cohort_size).alias("retention"),
    )
