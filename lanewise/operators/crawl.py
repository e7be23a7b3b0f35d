"""Crawl status: which matches are known, from which sources, and which are still missing."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from lanewise.functions.players import player_count, upgrade_count
from lanewise.functions.times import HOUR, has_date, start_date, utc_date
from lanewise.operators.versions import latest_matches, newest
from lanewise.sources.workspace import broadcast_if_small, materialize, reuse_shuffle

DELAY_LIMIT_HOURS = (2, 6, 24, 168)

# Maximum versions of one match to shuffle to a single task: a few megabytes of full rows.
MAX_COLLECTED_VERSIONS = 1000

# Sequence numbers are compared in nested blocks of 2**21, 2**42 and 2**64 numbers.
_BLOCK_BITS = (21, 42, 64)


def sequence_gaps(matches: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers between the observed minimum and maximum.

    Gaps are found within each small block, then between the small blocks of each larger one, and so
    on. This limits every sort to about four million rows, regardless of the data distribution.
    """
    seq_nums = matches.select(col("match_seq_num").alias("last")).distinct()
    block_window = Window.partitionBy(shiftright("last", _BLOCK_BITS[0])).orderBy(
        "last"
    )
    previous = lag("last").over(block_window)
    following = lead("last").over(block_window)
    neighbours = {"previous": previous, "following": following}
    is_interior = col("previous").isNotNull() & (col("following") - 1).eqNullSafe(
        col("last")
    )
    # Every level needs only the numbers that precede a gap or are first or last in their block.
    boundaries = materialize(
        seq_nums.withColumns(neighbours).filter(~is_interior).drop("previous")
    )
    levels = [boundaries]
    for inner_bits, outer_bits in pairwise(_BLOCK_BITS):
        block_ranges = boundaries.groupBy(shiftright("last", inner_bits)).agg(
            F.min("last").alias("first"), F.max("last").alias("last")
        )
        partition_keys = [shiftright("first", outer_bits)] if outer_bits < 64 else []
        following = lead("first").over(
            Window.partitionBy(*partition_keys).orderBy("first")
        )
        levels.append(block_ranges.select("last", following.alias("following")))
    return (
        reduce(DataFrame.unionByName, levels)
        .filter(col("following") - 1 > col("last"))
        .select(
            (col("last") + 1).alias("first_missing"),
            (col("following") - 1).alias("last_missing"),
            (col("following") - 1 - col("last")).alias("n_missing"),
        )
    )


def fetch_backlog(
    summaries: DataFrame, matches: DataFrame, details: DataFrame
) -> DataFrame:
    """Return matches in ``summaries`` with no stored row (``absent``) or result (``undecided``)."""
    seen_matches = summaries.groupBy("match_id").agg(
        count_distinct("fetched_at").alias("n_sightings"),
        F.min("fetched_at").alias("first_seen"),
        max_by("start_time", "fetched_at").alias("start_time"),
    )
    outcome_columns = ["match_id", "radiant_win"]
    outcome_counts = (
        matches.select(*outcome_columns)
        .unionByName(details.select(*outcome_columns))
        .groupBy("match_id")
        .agg(count("radiant_win").alias("n_outcomes"))
    )
    n_outcomes = col("n_outcomes")
    reason = when(n_outcomes.isNull(), "absent").when(n_outcomes == 0, "undecided")
    return (
        seen_matches.join(outcome_counts, "match_id", "left")
        .select(
            "match_id",
            reason.alias("reason"),
            "n_sightings",
            "first_seen",
            "start_time",
        )
        .dropna(subset="reason")
    )


def fetch_delays(matches: DataFrame) -> DataFrame:
    """Count, per start date, the matches first fetched within each delay limit of their start."""
    delay = unix_seconds(F.min("fetched_at")) - min_by("start_time", "fetched_at")
    first_fetches = matches.groupBy("match_id").agg(
        min_by("start_time", "fetched_at").alias("start_time"), delay.alias("delay")
    )
    within_limit_counts = [
        count_if(col("delay") <= hours * HOUR).alias(f"within_{hours}_hours")
        for hours in DELAY_LIMIT_HOURS
    ]
    return first_fetches.groupBy(start_date()).agg(
        count("*").alias("n_matches"),
        *within_limit_counts,
        F.max("delay").alias("longest_delay"),
    )


def compact_matches(matches: DataFrame) -> DataFrame:
    """Return the latest full row of each match, with its start date and its row and fetch counts.

    Full rows are shuffled once, by date, so a date-partitioned write needs no further shuffle.
    Versions of a match may disagree on the date. Its counts are therefore assigned to the date of
    its latest version, and versions on a date without those counts are dropped as stale.
    """
    versions = matches.dropna(subset="match_id")
    fetches = reuse_shuffle(
        versions.groupBy("match_id", "fetched_at").agg(
            F.max("start_time").alias("start_time"), count("*").alias("n_rows")
        )
    )
    counts = reuse_shuffle(
        fetches.groupBy("match_id").agg(
            utc_date(max_by("start_time", "fetched_at")).alias("start_date"),
            F.sum("n_rows").alias("n_rows"),
            count("fetched_at").alias("n_fetches"),
        )
    )
    # An invalid timestamp in a stale version must not fail the job.
    version_date = when(has_date(col("start_time")), start_date())
    df = _deduplicate_hot_keys(versions, counts).withColumn("start_date", version_date)
    days = fetches.groupBy(version_date.alias("day")).agg(
        F.sum("n_rows").alias("in_day")
    )
    # Each task sorts its input, so give it half as much data as a scan task reads.
    n_tasks = max(2 * matches.rdd.getNumPartitions(), 1)
    shuffled = _repartition_by_date(
        df.unionByName(counts, allowMissingColumns=True), days, n_tasks
    )

    totals = {name: F.max(name) for name in ("n_rows", "n_fetches")}
    latest = newest(
        shuffled, ["start_date", "task", "match_id"], col("fetched_at"), **totals
    )
    return latest.dropna(subset="n_rows").select(
        *matches.columns, *totals, "start_date"
    )


def known_matches(
    matches: DataFrame, details: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return one row per match, coalescing each field across sources, most complete source first.

    The three sources are unioned and aggregated in one shuffle instead of being joined.
    """
    n_players = when(player_count() > 0, player_count()).alias("n_players")
    common_fields = ["start_time", "lobby_type", n_players]
    result_fields = [*common_fields, "radiant_win", "duration"]
    sources = {
        "archive": (matches, result_fields),
        "details": (details, [*result_fields, upgrade_count().alias("n_upgrades")]),
        "summaries": (summaries, [*common_fields, "radiant_team_id", "dire_team_id"]),
    }
    source_dfs = [
        df.select("match_id", struct("fetched_at", *fields).alias(source))
        for source, (df, fields) in sources.items()
    ]
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), source_dfs
    )
    latest = unioned.groupBy("match_id").agg(
        *[max_by(source, f"{source}.fetched_at").alias(source) for source in sources]
    )

    def coalesce_field(field: str, *source_names: str) -> Column:
        return coalesce(*[f"{source}.{field}" for source in source_names]).alias(field)

    return latest.select(
        "match_id",
        *[col(source).isNotNull().alias(f"in_{source}") for source in sources],
        coalesce_field("start_time", *sources),
        coalesce_field("lobby_type", *sources),
        coalesce_field("radiant_win", "archive", "details"),
        coalesce_field("duration", "archive", "details"),
        coalesce(coalesce_field("n_players", *sources), lit(0)).alias("n_players"),
        "summaries.radiant_team_id",
        "summaries.dire_team_id",
        "details.n_upgrades",
    )


def _deduplicate_hot_keys(copies: DataFrame, counts: DataFrame) -> DataFrame:
    """Deduplicate only the matches with too many versions for one task, keeping the latest."""
    is_hot_key = col("n_rows") > MAX_COLLECTED_VERSIONS
    hot_keys = broadcast_if_small(counts.filter(is_hot_key).select("match_id"))
    if hot_keys.isEmpty():
        return copies
    latest = latest_matches(copies.join(hot_keys, "match_id", "left_semi"))
    return copies.join(hot_keys, "match_id", "left_anti").unionByName(latest)


def _repartition_by_date(
    df: DataFrame, daily_counts: DataFrame, n_tasks: int
) -> DataFrame:
    """Repartition ``df`` evenly, in ``start_date`` order, adding the partition id as ``task``.

    Small dates share a partition, and large ones are split by match. The bounds come from the row
    counts in ``daily_counts``, which avoids the extra scan that range partitioning would need.
    """
    offsets = daily_counts.select(
        "*",
        (F.sum("in_day").over(Window.orderBy("day")) - col("in_day")).alias("before"),
        F.sum("in_day").over(Window.partitionBy()).alias("total"),
    )
    joined = df.join(
        broadcast_if_small(offsets), col("start_date").eqNullSafe(col("day"))
    )
    position = col("before") + pmod(xxhash64("match_id"), "in_day")
    partition_id = (position * n_tasks / col("total")).cast("int")
    return joined.select(*df.columns, partition_id.alias("task")).repartitionById(
        n_tasks, "task"
    )
