"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lanewise.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (a, b) with a ``component``, one of its members.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. The
    graph shrinks by a constant factor on average, even along chains, so the number of iterations is
    logarithmic and the total work is linear. Neighbours are aggregated, never collected into lists.
    """
    edges = materialize(edges.select("a", "b").filter(col("a") != col("b")))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("leader", "final")
        labels = mapping.join(final_labels, "leader", "left").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    return labels.toDF("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64(lit(seed), "a")
    hash_b = xxhash64(lit(seed), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("leader"),
        least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "draw").alias("leader"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped = edges.join(mapping.toDF("a", "leader_a"), "a").join(
        mapping.toDF("b", "leader_b"), "b"
    )
    ends = ("leader_a", "leader_b")
    cross_edges = mapped.filter(col("leader_a") != col("leader_b"))
    return cross_edges.select(
        least(*ends).alias("a"), greatest(*ends).alias("b")
    ).distinct()
