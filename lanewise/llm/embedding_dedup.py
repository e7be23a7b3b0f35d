"""Cluster near-duplicate vectors with collision-counting locality-sensitive hashing (LSH).

Vectors are sorted along many random projections. Two vectors collide on a projection if one falls
in a narrow window centred on the other (Huang et al., 2015). Similar pairs collide on most
projections and others on few, so cosine similarity is only computed for pairs with enough
collisions. The required count is the highest that still meets the target recall for a pair exactly
at the similarity threshold.

Each window covers a fixed fraction of the sorted vectors, so a large label is first partitioned
into cells (LSH buckets) by random hyperplanes, using as many independent partitionings (cuts) as
the target recall requires. This replicates its vectors, so cells are searched in multiple passes,
keeping only one pass's shuffle data on disk at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from lanewise.llm.linkage import smallest_reachable, union_components, with_component_id
from lanewise.llm.staging import Store, broadcast_if_small, store, temporary_store
from lanewise.llm.tasks import Columns, map_column, map_groups

MIN_COSINE = 0.93
RECALL = 0.99999
N_PROJECTIONS = 64
VECTORS_PER_CELL = 8192

# Window half-width, in multiples of the threshold distance. Such a pair collides 89% of the time.
_WINDOW_RADII = 1.6
_MANY_PLANES = 32
_PAIRS_PER_STRIP = 1 << 18
_COMPONENTS_PER_CHECK = 1 << 20
# Each pass shuffles two copies of each vector, unless that is too few rows to justify a pass.
_COPIES_PER_WAVE = 2
_LEAST_WAVE_ROWS = 2_000_000
_GROUP_KEYS = ["label", "n_dims"]
_CELL_KEYS = [*_GROUP_KEYS, "cut", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_TILE_RESULT_SCHEMA = "node long, n_links long, a long, b long"


@dataclass(frozen=True)
class LshSearch:
    """LSH search that finds a pair with cosine >= ``min_cosine`` with probability >= ``recall``."""

    min_cosine: float = MIN_COSINE
    recall: float = RECALL
    n_projections: int = N_PROJECTIONS
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "min_cosine and recall must lie in (0, 1), n_projections in 1 to 255"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget."""
        p_collision = math.erf(_WINDOW_RADII / math.sqrt(2))
        n = self.n_projections
        cdf = accumulate(
            math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
            for k in range(n)
        )
        return sum(probability <= (1 - self.recall) / 2 for probability in cdf)

    def n_cuts(self, n_planes: int) -> int:
        """Return the cuts needed to stay within the other half of the false-negative budget."""
        p_same_cell = (1 - math.acos(self.min_cosine) / math.pi) ** n_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2, 1 - p_same_cell))
            if n_planes
            else 1
        )

    @cached_property
    def least_planes(self) -> int:
        """The fewest hyperplanes at which partitioning reduces the pair count across all cuts."""
        return next(
            (n for n in range(1, _MANY_PLANES) if self.n_cuts(n) < 2**n), _MANY_PLANES
        )

    def cells(self, unit_vectors: np.ndarray, n_planes: int) -> np.ndarray:
        """Return each unit vector's cell in each cut.

        Values are rounded to integers so that the result is deterministic across machines.
        """
        shape = (self.n_cuts(n_planes), unit_vectors.shape[1], n_planes)
        planes = np.round(np.random.default_rng([self.seed, 1]).normal(0, 2**12, shape))
        quantized = np.round(unit_vectors * 2**20)
        bit_weights = 1 << np.arange(n_planes)
        return np.column_stack(
            [(quantized @ cut_planes > 0) @ bit_weights for cut_planes in planes]
        )

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, target) indices for pairs that meet the collision threshold.

        Inputs must be unit vectors. If ``targets`` is None, each query is paired with later queries.
        """
        shape = (self.n_projections, queries.shape[1])
        directions = np.random.default_rng([self.seed, 0]).normal(size=shape)
        query_proj = directions @ queries.T
        target_proj = query_proj if targets is None else directions @ targets.T
        rank_dtype = np.min_scalar_type(target_proj.shape[1])
        half_width = self._half_width
        ranks = np.argsort(np.argsort(target_proj)).astype(rank_dtype)
        sorted_proj = np.sort(target_proj)
        lows = np.array(
            list(map(np.searchsorted, sorted_proj, query_proj - half_width)), rank_dtype
        )
        widths = (
            np.array(
                list(map(np.searchsorted, sorted_proj, query_proj + half_width)),
                rank_dtype,
            )
            - lows
        )

        batch_size = max(_PAIRS_PER_STRIP // max(target_proj.shape[1], 1), 1)
        for row_offset in range(0, len(queries), batch_size):
            batch = slice(row_offset, row_offset + batch_size)
            column_offset = row_offset if targets is None else 0
            collisions = np.zeros(
                (len(queries[batch]), target_proj.shape[1] - column_offset), np.uint8
            )
            for rank, low, width in zip(
                ranks[:, column_offset:], lows, widths, strict=True
            ):
                # Unsigned subtraction wraps ranks below the window around to values above it.
                collisions += (rank - low[batch, None] < width[batch, None]).view(
                    np.uint8
                )
            is_candidate = collisions >= self.min_collisions
            rows, columns = np.nonzero(
                np.triu(is_candidate, 1) if targets is None else is_candidate
            )
            yield rows + row_offset, columns + column_offset

    @property
    def _half_width(self) -> float:
        return _WINDOW_RADII * math.sqrt(2 - 2 * self.min_cosine)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    search: LshSearch | None = None,
    vectors_per_cell: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Link rows of (vec_id, embedding, label) that share a label and have high cosine similarity.

    Each output row has ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is
    its own). Every link is verified in double precision. Identical vectors are deduplicated before
    the search, and pairs are counted inside tasks and never written out. Oversized cells are split
    into tiles and searched by multiple tasks.

    A row has no links if its id or label is null, or if its vector is null, zero or has a null or
    non-finite element. A row with a null id is kept and has a null component. Vectors of different
    dimensions never link. Duplicate rows link to each other, and rows with the same id share a
    component. Other columns are ignored. Empty input returns no rows.
    """
    search = search or LshSearch()
    df = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    is_valid = coalesce(is_valid & isnotnull("vec_id") & isnotnull("label"), lit(False))
    with temporary_store(df.sparkSession) as materialize:
        distinct_vectors = materialize(
            df.filter(is_valid)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
            .withColumns(
                {"node": monotonically_increasing_id(), "n_dims": F.size("embedding")}
            )
        )
        matches = _search_in_waves(
            distinct_vectors, search, vectors_per_cell, materialize
        )
        degrees = materialize(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        )
        n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
        nodes = materialize(
            distinct_vectors.join(
                broadcast_if_small(degrees), "node", "left"
            ).withColumn("n_links", n_links)
        )
        joined = df.filter(is_valid).join(nodes, ["label", "embedding"])
        members = materialize(joined.select("vec_id", "first_id", "n_links"))

        edges = matches.select("a", "b").union(members.select("vec_id", "first_id"))
        components = smallest_reachable(edges.filter(col("a") != col("b")), materialize)
        invalid_rows = df.filter(~is_valid).select("vec_id", lit(0))
        clustered = with_component_id(
            members.drop("first_id").union(invalid_rows), "vec_id", components
        )
        return store(
            clustered.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )


def _search_in_waves(
    distinct_vectors: DataFrame, search: LshSearch, size: int, materialize: Store
) -> DataFrame:
    """Run :func:`_search_tile` on all tiles, pass by pass, and union the materialized results."""
    assignments = _assign_cells(distinct_vectors, search, size, materialize)
    cell_counts = materialize(assignments.groupBy(*_CELL_KEYS).count())
    n_chunks = greatest(F.round(col("count") / size).cast("int"), lit(1))
    cell_counts = cell_counts.withColumn("n_chunks", n_chunks)
    totals = F.sum(when(col("cut") == 0, col("count"))), expr("sum(count * n_chunks)")
    n_vectors, n_copies = (total or 1 for total in cell_counts.agg(*totals).first())
    n_passes = math.ceil(n_copies / max(_COPIES_PER_WAVE * n_vectors, _LEAST_WAVE_ROWS))

    tiles = _assign_tiles(
        assignments, cell_counts.filter(col("n_chunks") > 1).drop("count")
    )
    pass_id = pmod(xxhash64(*_TILE_KEYS), lit(n_passes))
    passes = (
        tiles.filter(pass_id == index).groupBy(*_TILE_KEYS) for index in range(n_passes)
    )
    search_tile = partial(_search_tile, search=search)
    return reduce(
        DataFrame.union,
        [
            materialize(map_groups(grouped, search_tile, _TILE_RESULT_SCHEMA))
            for grouped in passes
        ],
    )


def _assign_cells(
    distinct_vectors: DataFrame, search: LshSearch, size: int, materialize: Store
) -> DataFrame:
    """Assign each vector a ``cell`` per ``cut``. Labels too small to partition get one cell."""

    def compute_cells(batch: pa.Table) -> Columns:
        shapes = np.column_stack([batch["n_dims"], batch["n_planes"]])
        cells = [None] * len(batch)
        for shape in np.unique(shapes, axis=0):
            row_indices = np.flatnonzero((shapes == shape).all(axis=1))
            vectors, norms = _to_scaled_matrix(batch["embedding"].take(row_indices))
            cell_ids = search.cells(vectors / norms[:, None], shape[1])
            for row, row_cells in zip(row_indices, cell_ids, strict=True):
                cells[row] = row_cells
        return {"cells": cells}

    required_planes = ceil(log2(count("*") / size))
    n_planes = (
        when(required_planes >= search.least_planes, required_planes)
        .otherwise(0)
        .alias("n_planes")
    )
    plane_counts = materialize(distinct_vectors.groupBy(*_GROUP_KEYS).agg(n_planes))
    if plane_counts.filter(col("n_planes") > 0).isEmpty():
        return distinct_vectors.withColumns(
            dict.fromkeys(["n_planes", "cut", "cell"], lit(0))
        )
    with_planes = distinct_vectors.join(broadcast_if_small(plane_counts), _GROUP_KEYS)
    with_cells = materialize(
        map_column(
            with_planes,
            "embedding",
            compute_cells,
            "cells array<long>",
            with_planes.columns,
        )
    )
    return with_cells.select(
        *with_planes.columns, posexplode("cells").alias("cut", "cell")
    )


def _assign_tiles(assignments: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Replicate each vector to every tile, a (low, high) chunk pair, that includes its ``chunk``.

    Only oversized cells have more than one tile.
    """
    n_chunks = coalesce("n_chunks", lit(1))
    chunked = assignments.join(
        broadcast_if_small(oversized_cells), _CELL_KEYS, "left"
    ).select(
        *assignments.columns,
        pmod(xxhash64("node"), n_chunks).alias("chunk"),
        explode(sequence(lit(0), n_chunks - 1)).alias("partner"),
    )
    tile_columns = {
        "low": least("chunk", "partner"),
        "high": greatest("chunk", "partner"),
    }
    return chunked.withColumns(tile_columns).drop("partner")


def _search_tile(tile: pa.Table, search: LshSearch) -> Columns:
    """Return each linked vector's link count and an edge (a, b) to its component root in a tile."""
    tile = tile.sort_by("chunk")
    cut, n_planes, low, high = (
        tile[key][0].as_py() for key in ("cut", "n_planes", "low", "high")
    )
    vectors, norms = _to_scaled_matrix(tile["embedding"])
    unit_vectors = vectors / norms[:, None]
    copies = tile["copies"].to_numpy()
    earlier_cells = search.cells(unit_vectors, n_planes)[:, :cut]
    target_offset = np.searchsorted(tile["chunk"].to_numpy(), high)
    sides = (
        (unit_vectors, None)
        if low == high
        else (unit_vectors[:target_offset], unit_vectors[target_offset:])
    )

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    batch_size = max(_COMPONENTS_PER_CHECK // vectors.shape[1], 1)
    for query_indices, target_indices in search.candidates(*sides):
        for start in range(0, len(query_indices), batch_size):
            a = query_indices[start : start + batch_size]
            b = target_indices[start : start + batch_size] + target_offset
            # Deduplicate pairs: count each only in the first cut where both vectors share a cell.
            is_new = (earlier_cells[a] != earlier_cells[b]).all(axis=1)
            a, b = a[is_new], b[is_new]
            is_similar = (
                np.vecdot(vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= search.min_cosine
            )
            a, b = a[is_similar], b[is_similar]
            np.add.at(n_links, np.append(a, b), copies[np.append(b, a)])
            roots = union_components(roots, a, b)
    has_links = n_links > 0
    ids = tile["first_id"].to_numpy()
    nodes = tile["node"].to_numpy()[has_links]
    return {
        "node": nodes,
        "n_links": n_links[has_links],
        "a": ids[has_links],
        "b": ids[roots[has_links]],
    }


def _to_scaled_matrix(embeddings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Stack equal-length vectors into a matrix and return it with its row norms.

    Each row is first scaled by a power of two to avoid overflow.
    """
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
