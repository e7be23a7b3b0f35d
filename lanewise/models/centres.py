"""K-means iterations for datasets too large for MLlib to cache as one object per point.

Each iteration is one Spark job over packed blocks, shared by all unconverged clusterings. A block
holds nearby points, so its bounding box prunes most centres for all of them at once. Points are
partitioned spatially, one region per task, so bounding boxes shrink as the table grows.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lanewise.models.blocks import narrowed, repartition_into_blocks

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS = 10_000
_MAX_ROWS_PER_SPLIT = 2_000_000
_AXIS_SAMPLE_ROWS = 4_000
# Above this magnitude, computing distances by matrix multiplication loses too much precision.
_MAX_MATMUL_COORDINATE = 100_000


def run_kmeans(
    points: DataFrame, initial_centres: Sequence[np.ndarray], max_iter: int, tol: float
) -> list[np.ndarray]:
    """Run Lloyd's algorithm on each set of initial centres until none moves more than ``tol``.

    ``points`` has the coordinate columns followed by a weight. Empty clusters keep their centres.
    """
    centres = [np.array(initial, float) for initial in initial_centres]
    active = list(range(len(initial_centres)))
    with repartition_into_blocks(
        points, points.count(), _partition_points, _pack_blocks
    ) as blocks:
        for _ in range(max_iter):
            if not active:
                break
            totals = blocks.map(partial(_totals, [centres[i] for i in active])).sum()
            for i in list(active):
                previous = centres[i]
                sums, totals = np.split(totals, [len(previous)])
                has_points = sums[:, -1] > 0
                centres[i] = previous.copy()
                centres[i][has_points] = sums[has_points, :-1] * (
                    1 / sums[has_points, -1:]
                )
                if np.linalg.norm(centres[i] - previous, axis=1).max() <= tol:
                    active.remove(i)
    return centres


def nearest_centre(stats: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centre nearest to a row's ``stats``. Ties go to the lowest index."""
    centre_matrix = np.array(centres, float)

    @arrow_udf("int")
    def find_nearest(*columns: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centre_indices(_as_matrix(columns), centre_matrix), pa.int32()
        )

    return find_nearest(*stats)


def _as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    )


def _concat_in_chunks(pieces: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate the point arrays in ``pieces`` into chunks of bounded size."""
    buffer, n_buffered = [], 0
    for piece in pieces:
        buffer.append(piece)
        n_buffered += piece.shape[1]
        if n_buffered >= _MAX_ROWS_PER_SPLIT:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def _split_into_regions(
    points: np.ndarray, numbers: range
) -> Iterator[tuple[int, np.ndarray]]:
    """Split points on their highest-variance axes into balanced regions, indexed by ``numbers``."""
    n_points = points.shape[1]
    n_lower = len(numbers) // 2
    if n_points and not n_lower:
        yield numbers[0], points
    elif n_points:
        axis = points[:-1, :: math.ceil(n_points / _AXIS_SAMPLE_ROWS)].std(1).argmax()
        split_index = n_points * n_lower // len(numbers)
        lower, upper = np.split(points[axis].argsort(kind="stable"), [split_index])
        yield from _split_into_regions(points.take(lower, axis=1), numbers[:n_lower])
        yield from _split_into_regions(points.take(upper, axis=1), numbers[n_lower:])


def _partition_points(
    batches: Iterator[pa.RecordBatch], tasks: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split points into one region per task. Similar distributions yield similar boundaries."""
    for points in _concat_in_chunks(
        narrowed(_as_matrix(batch.columns)) for batch in batches
    ):
        yield from _split_into_regions(points, range(tasks))


def _pack_blocks(pieces: Iterator[np.ndarray]) -> Iterator[tuple]:
    for points in _concat_in_chunks(pieces):
        for _, region in _split_into_regions(
            points, range(math.ceil(points.shape[1] / _BLOCK_ROWS))
        ):
            yield _block(region)


def _block(points: np.ndarray) -> tuple:
    """Pack points with their bounding box and totals. Most midpoint offsets fit in one byte."""
    low = points[:-1].min(1).astype(float)
    high = points[:-1].max(1).astype(float)
    origin = np.where(high - low < _MAX_MATMUL_COORDINATE, np.ceil((low + high) / 2), 0)
    offsets = narrowed(points[:-1] - origin[:, None])
    return (
        offsets,
        narrowed(points[-1]),
        origin,
        low,
        high,
        _apply_weights(points).sum(1),
    )


def _apply_weights(points: np.ndarray) -> np.ndarray:
    weighted = points.astype(float)
    weighted[:-1] *= weighted[-1]
    return weighted


def _candidate_centres(
    low: np.ndarray, high: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the indices of the centres that could be nearest to a point in the bounding box.

    A centre is pruned if the one nearest to the midpoint is closer everywhere in the box.
    """
    nearest = centres[((centres - (low + high) / 2) ** 2).sum(1).argmin()]
    corners = np.where(centres > nearest, high, low)
    return np.flatnonzero(
        ((corners - centres) ** 2).sum(1) <= ((corners - nearest) ** 2).sum(1)
    )


def _is_matmul_safe(coordinates: np.ndarray) -> bool:
    magnitudes = float(coordinates.max(initial=0)), -float(coordinates.min(initial=0))
    return max(magnitudes) <= _MAX_MATMUL_COORDINATE


def _nearest_centre_indices(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each column of ``coordinates``."""
    if not _is_matmul_safe(coordinates):
        return np.argmin(
            [((coordinates.T - centre) ** 2).sum(1) for centre in centres], axis=0
        )
    augmented = np.vstack([coordinates, np.ones(coordinates.shape[1])])
    return (augmented.T @ np.vstack([-2 * centres.T, (centres**2).sum(1)])).argmin(1)


def _cluster_sums(
    coordinates: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Sum weighted coordinates and weights by nearest centre, returning one row per centre."""
    points = np.vstack([coordinates, np.ones(len(weights))])
    weighted = points * weights.astype(float)
    if _is_matmul_safe(coordinates):
        # Vectorizing across points is faster than a per-point argmin over a few centres.
        scores = np.column_stack([-2 * centres, (centres**2).sum(1)]) @ points
        sums = np.equal(scores, scores.min(0), out=scores) @ weighted.T
        # Excess weight indicates a tied point, which must be assigned only to its first centre.
        if sums[:, -1].sum() == weighted[-1].sum():
            return sums
    assignments = _nearest_centre_indices(points[:-1], centres)
    return np.transpose(
        [np.bincount(assignments, values, len(centres)) for values in weighted]
    )


def _totals(clusterings: Sequence[np.ndarray], block: tuple) -> np.ndarray:
    """Sum a block's weighted coordinates and weights, one row per centre of each clustering."""
    offsets, weights, origin, low, high, block_totals = block
    totals = []
    for centres in clusterings:
        candidates = _candidate_centres(low, high, centres)
        cluster_totals = np.zeros((len(centres), len(block_totals)))
        if len(candidates) == 1:
            cluster_totals[candidates] = block_totals
        else:
            sums = _cluster_sums(offsets, weights, centres[candidates] - origin)
            sums[:, :-1] += sums[:, -1:] * origin
            cluster_totals[candidates] = sums
        totals.append(cluster_totals)
    return np.vstack(totals)
