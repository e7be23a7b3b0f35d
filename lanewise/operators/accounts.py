"""Career statistics, streaks and sessions per account, from the latest version of each match.

The data can be heavily skewed, with one account in a large share of all matches, so these
operators never sort or collect all of an account's matches in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from lanewise.functions.lists import is_first_occurrence
from lanewise.functions.numbers import floor_to
from lanewise.functions.players import (
    ANONYMOUS_ACCOUNT,
    NO_HERO,
    explode_sides,
    has_won,
    is_named_account,
    select_player_fields,
    side_accounts,
    side_won,
)
from lanewise.functions.times import HOUR
from lanewise.operators.ordering import with_range_slices
from lanewise.operators.versions import latest_matches

_COMBAT_STATS = ("kills", "deaths", "assists")


def account_sides(matches: DataFrame) -> DataFrame:
    """Return the distinct non-anonymous ``accounts`` and ``won`` flag for each match and side."""
    latest_df = latest_matches(matches, "start_time", "radiant_win", *side_accounts())
    sides = latest_df.select(
        "match_id", "start_time", "radiant_win", explode_sides("accounts")
    )
    return sides.withColumn("won", side_won()).drop("radiant_win")


def career_stats(matches: DataFrame) -> DataFrame:
    """Return career totals and the most played hero per account. Anonymous players share a row."""
    fields = select_player_fields(
        "account_id", "player_slot", "hero_id", *_COMBAT_STATS
    )
    latest_df = latest_matches(matches, "start_time", "radiant_win", fields).select(
        "start_time",
        "radiant_win",
        col("players.account_id").alias("accounts"),
        "players",
    )
    players = latest_df.select("*", posexplode("players").alias("place", "player"))
    hero_stats = (
        players.select("start_time", "radiant_win", "accounts", "place", "player.*")
        .dropna(subset="account_id")
        .groupBy("account_id", nullif("hero_id", lit(NO_HERO)).alias("hero_id"))
        .agg(
            count("*").alias("appearances"),
            count_if(is_first_occurrence("accounts", "account_id", "place")).alias(
                "n_matches"
            ),
            count_if(has_won()).alias("wins"),
            *[F.sum(coalesce(stat, lit(0))).alias(stat) for stat in _COMBAT_STATS],
            F.min("start_time").alias("first_start_time"),
            F.max("start_time").alias("last_start_time"),
        )
    )
    sum_columns = ("appearances", "n_matches", "wins", *_COMBAT_STATS)
    hero_sort_key = when(
        col("hero_id").isNotNull(), struct(-col("appearances"), "hero_id")
    )
    return hero_stats.groupBy("account_id").agg(
        (col("account_id") == ANONYMOUS_ACCOUNT).alias("is_anonymous"),
        *[F.sum(column).alias(column) for column in sum_columns],
        count("hero_id").alias("n_heroes"),
        min_by("hero_id", hero_sort_key).alias("favourite_hero"),
        F.min("first_start_time").alias("first_start_time"),
        F.max("last_start_time").alias("last_start_time"),
    )


def sessionize(matches: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Group each account's matches into sessions, splitting on gaps over ``max_gap`` seconds.

    Matches that start in the same ``max_gap``-second time bucket always share a session. They are
    pre-aggregated to one row per account and bucket, however many matches the account has.
    """
    accounts = array_distinct(F.filter("players.account_id", is_named_account))
    end_time = col("start_time") + greatest("duration", lit(0))
    latest_df = latest_matches(
        matches, "start_time", end_time.alias("end_time"), accounts.alias("accounts")
    )
    time_buckets = (
        latest_df.select(
            "start_time", "end_time", explode("accounts").alias("account_id")
        )
        .groupBy("account_id", floor_to(col("start_time"), max_gap + 1))
        .agg(
            F.min("start_time").alias("start"),
            F.max("end_time").alias("end"),
            count("*").alias("n_matches"),
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("start")
    max_previous_end = F.max("end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("start") - max_previous_end > max_gap, lit(True))
    return (
        time_buckets.withColumn("opens", is_new_session.cast("int"))
        .withColumn("session_no", F.sum("opens").over(account_window).cast("int"))
        .groupBy("account_id", "session_no")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("n_matches").alias("n_matches"),
        )
    )


def streaks(matches: DataFrame) -> DataFrame:
    """Return each account's longest win and loss streaks and current streak (negative for losses).

    Results are range-partitioned into slices, and each slice is reduced to its first, last and
    longest runs. Merging those summaries in order combines runs that span slice boundaries.
    """
    results = (
        account_sides(matches)
        .dropna(subset="won")
        .select(
            "start_time", "match_id", "won", explode("accounts").alias("account_id")
        )
    )
    slices = _summarize_runs(
        with_range_slices(results, "account_id", ["start_time", "match_id"])
    )
    summaries = sort_array(collect_list(struct("slice", "runs")))["runs"]
    accounts = slices.groupBy("account_id").agg(summaries.alias("summaries"))
    tail = F.slice("summaries", 2, array_size("summaries"))
    merged_df = accounts.withColumn(
        "runs", aggregate(tail, col("summaries")[0], _merge_run_summaries)
    )
    return merged_df.select(
        "account_id",
        "runs.games",
        greatest("runs.best", lit(0)).alias("longest_win_streak"),
        greatest(-col("runs.worst"), lit(0)).alias("longest_loss_streak"),
        col("runs.last").alias("current_streak"),
    )


def _summarize_runs(results: DataFrame) -> DataFrame:
    """Summarize run lengths per account and slice: positive for wins, negative for losses."""
    slice_window = Window.partitionBy("account_id", "slice").orderBy(
        "start_time", "match_id"
    )
    game_no = row_number().over(slice_window)
    cumulative_wins = F.sum(col("won").cast("int")).over(slice_window)
    # Gaps and islands: the cumulative count of the opposite result identifies each run.
    run_no = when(col("won"), game_no - cumulative_wins).otherwise(cumulative_wins)
    runs = (
        results.withColumns({"game_no": game_no, "run_no": run_no})
        .groupBy("account_id", "slice", "won", "run_no")
        .agg(
            F.sum(when(col("won"), 1).otherwise(-1)).alias("run"),
            F.min("game_no").alias("game_no"),
        )
    )
    summary = struct(
        F.sum(F.abs("run")).alias("games"),
        min_by("run", "game_no").alias("first"),
        max_by("run", "game_no").alias("last"),
        F.max("run").alias("best"),
        F.min("run").alias("worst"),
    )
    return runs.groupBy("account_id", "slice").agg(summary.alias("runs"))


def _merge_run_summaries(earlier: Column, later: Column) -> Column:
    """Merge adjacent summaries. ``first`` is not updated, as it is only needed from ``later``."""
    is_same_run = (earlier["last"] > 0) == (later["first"] > 0)
    boundary_run = later["first"] + when(is_same_run, earlier["last"]).otherwise(0)
    is_single_run = F.abs(later["first"]) == later["games"]
    return struct(
        (earlier["games"] + later["games"]).alias("games"),
        earlier["first"].alias("first"),
        when(is_single_run, boundary_run).otherwise(later["last"]).alias("last"),
        greatest(earlier["best"], later["best"], boundary_run).alias("best"),
        least(earlier["worst"], later["worst"], boundary_run).alias("worst"),
    )
