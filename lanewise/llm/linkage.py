"""Group linked ids into connected components, each labelled with its smallest id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from lanewise.llm.staging import Store, broadcast_if_small, temporary_store
from lanewise.llm.tasks import OutputSchema
from lanewise.operators.components import connected_components

MAX_TASK_LINKS = 1_000_000


def smallest_reachable(
    links: DataFrame, store: Store, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Map each ``node`` of the materialized links (a, b) to its ``component_id``.

    The component id is the smallest node in the component, and that node itself is omitted. Up to
    ``max_task_links`` links (16 MB by default) are resolved in a single task. Larger graphs use
    distributed contraction, with the same result.
    """
    links = links.select("a", "b")
    if links.count() <= max_task_links:
        output = OutputSchema(links.sparkSession, "node long, component_id long")

        def resolve_components(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if all_batches := list(batches):
                edges = pa.Table.from_batches(all_batches)
                nodes, roots = to_star_edges(
                    edges["a"].to_numpy(), edges["b"].to_numpy()
                )
                yield from output.table(
                    {"node": nodes, "component_id": roots}
                ).to_batches()

        return store(links.coalesce(1).mapInArrow(resolve_components, output.schema))
    with temporary_store(links.sparkSession) as store_temp:
        members = store_temp(connected_components(links))
        component_ids = store_temp(
            members.groupBy("component").agg(F.min("node").alias("component_id"))
        )
        labelled = members.join(broadcast_if_small(component_ids), "component").select(
            "node", "component_id"
        )
        return store(labelled.filter(col("node") != col("component_id")))


def with_component_id(
    df: DataFrame, id_column: str, components: DataFrame
) -> DataFrame:
    """Add each row's ``component_id`` from ``components``, defaulting to the row's own id."""
    joined = df.join(
        broadcast_if_small(components).withColumnRenamed("node", id_column),
        id_column,
        "left",
    )
    return joined.withColumn("component_id", coalesce("component_id", id_column))


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges (a, b) to one edge from each non-root id to its component's smallest id."""
    ids, indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = union_components(np.arange(len(ids)), indices[: len(a)], indices[len(a) :])
    is_non_root = roots != np.arange(len(ids))
    return ids[is_non_root], ids[roots[is_non_root]]


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components joined by the edges (a, b) and return an updated copy of ``roots``.

    This is a vectorized union-find, where ``roots[i]`` is the smallest member of ``i``'s component.
    """
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
