"""Infer player roles by clustering performances and labelling the clusters by gold per minute."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
)

from lanewise.functions.numbers import rounded_percent
from lanewise.functions.players import (
    ROLE_STATS,
    explode_players,
    has_won,
    is_radiant,
    select_player_fields,
)
from lanewise.models.clustering import (
    MAX_ITERATIONS,
    Clusters,
    Points,
    centre_schema,
    squared_distance,
)
from lanewise.models.training import fit_concurrently
from lanewise.operators.heroes import hero_names
from lanewise.operators.versions import latest_matches
from lanewise.sources.workspace import cached, create_small_dataframe

# A typical centre per role, in ascending order of gold per minute. Values follow ROLE_STATS order.
TYPICAL_CENTRES = {
    "support": (2, 14, 9, 250, 30, 300),
    "ganker": (8, 12, 8, 400, 100, 450),
    "carry": (10, 8, 6, 550, 200, 550),
}
ROLES = tuple(TYPICAL_CENTRES)


def extract_performances(
    matches: DataFrame, stats: Sequence[str] = ROLE_STATS, winners_only: bool = False
) -> DataFrame:
    """Return one row per match and player, dropping rows with a null in any of ``stats``."""
    fields = explode_players("player_slot", "hero_id", *stats)
    players = matches.select("match_id", "radiant_win", fields).dropna(
        subset=list(stats)
    )
    return players.filter(has_won()) if winners_only else players


def get_latest_performances(matches: DataFrame) -> DataFrame:
    """Return the performances from the most recently fetched version of each match."""
    fields = select_player_fields("player_slot", "hero_id", *ROLE_STATS)
    return extract_performances(latest_matches(matches, "radiant_win", fields))


def fit_role_clusters(
    players: DataFrame, stats: Sequence[str] = ROLE_STATS
) -> Clusters:
    """Cluster the performances, with one cluster per role."""
    return Points.of(players, stats).cluster(len(ROLES))


def with_role_names(df: DataFrame, names: Sequence[str] = ROLES) -> DataFrame:
    """Replace ``group_no`` with ``predicted_role``, the entry at that index in ``names``."""
    named_df = df.withColumn("group_no", lit(list(names))[col("group_no")])
    return named_df.withColumnRenamed("group_no", "predicted_role")


def hero_cluster_distribution(
    clusters: Clusters, heroes: DataFrame, hero_counts: DataFrame | None = None
) -> DataFrame:
    """Return the distribution of each catalogued hero's performances across clusters.

    Percentages are rounded independently, so they may not sum to 100 per hero. Pass precomputed
    cluster counts by ``hero_id`` as ``hero_counts`` to avoid another scan of the points.
    """
    hero_counts = clusters.tally("hero_id") if hero_counts is None else hero_counts
    counts = hero_counts.withColumnRenamed("n_points", "group_points")
    hero_points = F.sum("group_points").over(Window.partitionBy("hero_id"))
    distribution = counts.join(hero_names(heroes), "hero_id").withColumn(
        "hero_points", hero_points
    )
    return distribution.select(
        "hero_id",
        "group_no",
        "localized_name",
        "hero_points",
        "group_points",
        rounded_percent(col("group_points"), col("hero_points")).alias("percentage"),
        *clusters.centre_columns(),
    )


def get_role_assignments(clusters: Clusters) -> DataFrame:
    """Return each performance with its predicted role and its distance to the cluster centre."""
    return with_role_names(clusters.assign(clusters.points.rows)).select(
        "match_id",
        "player_slot",
        "hero_id",
        *[col(stat).cast("double") for stat in clusters.points.stats],
        "predicted_role",
        sqrt("squared_error").alias("distance"),
    )


def team_mixes(clusters: Clusters) -> DataFrame:
    """Return the outcome and the player count per role for each side of each match."""

    def count_role(role: str) -> Column:
        return (
            count_if(col("group_no") == ROLES.index(role))
            .cast("int")
            .alias(f"n_{role}")
        )

    return (
        clusters.assign(clusters.points.rows.dropna(subset="player_slot"))
        .groupBy("match_id", is_radiant().alias("is_radiant"), has_won().alias("won"))
        .agg(count("*").cast("int").alias("n_points"), *map(count_role, ROLES))
    )


def mix_records(compositions: DataFrame) -> DataFrame:
    """Return each role composition's team count and its win rate over known outcomes."""
    return compositions.groupBy(*[f"n_{role}" for role in ROLES]).agg(
        count("*").alias("teams"), avg(col("won").cast("int")).alias("win_rate")
    )


def compare_role_counts(
    players: DataFrame, k_values: Iterable[int] = range(2, 9)
) -> DataFrame:
    """Return the cluster centres, sizes and errors for each ``k`` in ``k_values``."""
    k_values = list(k_values)
    models = dict(
        zip(
            k_values, Points.of(players, ROLE_STATS).cluster_each(k_values), strict=True
        )
    )

    def summarize(k: int) -> DataFrame:
        return models[k].summary().select(lit(k).alias("k"), "*")

    return reduce(
        DataFrame.unionByName,
        fit_concurrently(players.sparkSession, summarize, k_values),
    )


def refine_centres(
    players: DataFrame, initial_centres: Mapping[str, Sequence[float]] = TYPICAL_CENTRES
) -> DataFrame:
    """Run k-means from named initial centres until convergence or ``MAX_ITERATIONS``.

    Fixed initial centres, which MLlib's k-means does not support, keep role labels consistent
    across runs. Each iteration is one aggregation with integer sums, so the result is independent
    of row order. Ties go to the first centre listed, and an empty cluster keeps its previous
    centre.
    """
    centres = [tuple(map(float, centre)) for centre in initial_centres.values()]
    with cached(players.select(*ROLE_STATS)) as points:
        for _ in range(MAX_ITERATIONS):
            previous_centres = centres
            sizes, centres = _update_centres(points, previous_centres)
            if centres == previous_centres:
                break
    return create_small_dataframe(
        players.sparkSession,
        [
            (role, size, *centre)
            for role, size, centre in zip(initial_centres, sizes, centres, strict=True)
        ],
        f"predicted_role string, n_points long, {centre_schema(ROLE_STATS)}",
    )


def _update_centres(
    points: DataFrame, centres: list[tuple]
) -> tuple[list[int], list[tuple]]:
    distances = array(*[squared_distance(ROLE_STATS, centre) for centre in centres])
    nearest_index = array_position("distances", array_min("distances")) - 1
    totals = (
        points.withColumn("distances", distances)
        .groupBy(nearest_index)
        .agg(count("*"), *map(F.sum, ROLE_STATS))
    )
    sizes = [0] * len(centres)
    new_centres = list(centres)
    for index, size, *sums in totals.collect():
        sizes[index] = size
        new_centres[index] = tuple(total / size for total in sums)
    return sizes, new_centres
