"""Deduplication operators that keep the latest version of each record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from lanewise.sources.workspace import broadcast_if_small, materialize


def newest(
    df: DataFrame, keys: list[str], order_col: Column, **aggs: Column
) -> DataFrame:
    """Return the full row with the greatest ``order_col`` for each key.

    Each of ``aggs`` adds or replaces a column with an aggregate over all of the key's rows. Partial
    aggregation runs before the shuffle, so each task shuffles at most one row per key regardless of
    the number of duplicates.
    """
    value_cols = [column for column in df.columns if column not in [*keys, *aggs]]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), order_col).alias("winner"),
        *[expr.alias(name) for name, expr in aggs.items()],
    )
    return latest.select(*keys, "winner.*", *aggs)


def latest_matches(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``match_id``, ``fetched_at`` and ``columns`` from each match's last-fetched version.

    Only the selected columns are read and shuffled. If none are given, all columns are kept.
    """
    projected = (
        matches.select("match_id", "fetched_at", *columns) if columns else matches
    )
    return newest(projected, ["match_id"], col("fetched_at"))


def latest_full_matches(matches: DataFrame) -> DataFrame:
    """Return the full rows of :func:`latest_matches`, for jobs that group them by another key.

    A first pass over the ids finds the duplicated matches. If those ids are few enough to
    broadcast, only their rows are shuffled.
    """
    id_counts = matches.groupBy(col("match_id").alias("repeated_id")).count()
    duplicate_ids = broadcast_if_small(id_counts.filter(col("count") > 1).drop("count"))
    join_condition = col("match_id").eqNullSafe(col("repeated_id"))
    deduped = materialize(
        latest_matches(matches.join(duplicate_ids, join_condition, "left_semi"))
    )
    return deduped.unionByName(matches.join(duplicate_ids, join_condition, "left_anti"))
