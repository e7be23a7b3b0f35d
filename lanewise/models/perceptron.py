"""Train MLlib's multilayer perceptron on datasets too large for its built-in trainer.

MLlib caches every example as a dense vector: 1.8 KB for the ten heroes of a match. This module
keeps the examples sparse and sums the full-batch loss and gradient in one Spark job per pass.
The layers, seeded initial weights, loss function and model class are the same as MLlib's.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt

from lanewise.models.blocks import narrowed, packed
from lanewise.models.descent import minimize
from lanewise.sources.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this dense dataset size, MLlib's trainer is cheaper than calling into Python workers.
MAX_DENSE_BYTES = 256 * 1024**2
# Each task expands one block at a time, in tiles small enough to fit in the CPU cache.
_BLOCK_ROWS = 5_000
_INDICES_PER_TILE = 5_000
_MAX_RUN_ROWS = 40
_SCRATCH_BYTES = 24 * 1024**2
# Within this exponent, a product of exponentials neither overflows nor underflows.
_MAX_EXPONENT = 700


def needs_sparse_fit(estimator: Estimator, examples: DataFrame) -> bool:
    """Return whether ``estimator`` is an L-BFGS perceptron with too much data to cache densely."""
    return (
        isinstance(estimator, MultilayerPerceptronClassifier)
        and estimator.getSolver() == "l-bfgs"
        and 8 * estimator.getLayers()[0] * examples.count() > MAX_DENSE_BYTES
    )


def fit_sparse(
    estimator: MultilayerPerceptronClassifier,
    examples: DataFrame,
    mirrored: bool = False,
) -> MultilayerPerceptronClassificationModel:
    """Fit a model on all (label, features) rows using the params of ``estimator``.

    With ``mirrored``, each win must have a matching loss with the halves of its vector swapped.
    Each pair is stored as one row, and every pass computes both examples from it.
    """
    layers = estimator.getLayers()
    # With maxIter=0, MLlib returns a model holding its initial weights.
    zero_iter_estimator = estimator.copy().setMaxIter(0)
    one_example = materialize(examples.limit(1))
    initial_weights = zero_iter_estimator.fit(one_example).weights.toArray()
    training_df = examples.filter(col("label") == 1) if mirrored else examples
    unwrapped_df = training_df.select("label", unwrap_udt("features").alias("vector"))
    sparse_df = unwrapped_df.select("label", "vector.indices", "vector.values")
    with packed(sparse_df, training_df.count(), _pack_blocks) as blocks:

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            totals = blocks.mapPartitions(
                partial(_totals, layers, mirrored, weights)
            ).sum()
            return totals[1] / totals[0], totals[2:] / totals[0]

        weights = minimize(
            loss_and_gradient,
            initial_weights,
            estimator.getMaxIter(),
            estimator.getTol(),
        )
    return zero_iter_estimator.setInitialWeights(Vectors.dense(weights)).fit(
        one_example
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            yield _block(batch.slice(start, _BLOCK_ROWS))


def _block(batch: pa.RecordBatch) -> tuple:
    """Encode a batch as labels, distinct (column, value) terms and a row-to-term mapping.

    The mapping is indexed both ways, padded with -1: by row for the forward pass, and as runs of
    rows sharing a term for the backward pass. Rows are sorted by length so that a long row adds
    padding only to its own tile.
    """
    batch = batch.take(
        batch["values"].value_lengths().to_numpy().argsort(kind="stable")
    )
    lengths = batch["values"].value_lengths().to_numpy()
    row = np.repeat(np.arange(len(batch)), lengths)
    offset = np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]
    # Dense vectors have no indices, so a value's offset in the row is its column.
    column = offset.copy()
    value = batch["values"].flatten().to_numpy()
    is_sparse = batch["indices"].is_valid().to_numpy(zero_copy_only=False)
    column[is_sparse[row]] = batch["indices"].flatten().to_numpy()
    column, value = narrowed(column), narrowed(value)
    order = np.lexsort([value, column])
    row = row[order]
    offset = offset[order]
    column = column[order]
    value = value[order]
    is_term_start = np.ones(len(row), bool)
    is_term_start[1:] = (column[1:] != column[:-1]) | (value[1:] != value[:-1])
    terms_by_row = np.full((lengths.max(initial=1), len(batch)), -1)
    terms_by_row[offset, row] = np.cumsum(is_term_start) - 1
    labels = batch["label"].to_numpy()
    term_starts = np.flatnonzero(is_term_start)
    runs, run_offsets = _split_into_runs(row, term_starts)
    arrays = map(
        narrowed, (labels, column[term_starts], value[term_starts], run_offsets)
    )
    return *arrays, _split_into_tiles(terms_by_row), _split_into_tiles(runs)


def _split_into_runs(
    rows: np.ndarray, term_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's ``rows`` as fixed-length runs (one per column) and its first run's index.

    Runs are short relative to the average number of rows per term, which limits padding.
    """
    counts = np.diff(term_starts, append=len(rows))
    run_length = np.clip(len(rows) // max(4 * len(term_starts), 1), 1, _MAX_RUN_ROWS)
    n_runs = -(-counts // run_length)
    run_offsets = np.cumsum(n_runs) - n_runs
    runs = np.full(run_length * n_runs.sum(), -1)
    runs[
        np.arange(len(rows)) + np.repeat(run_length * run_offsets - term_starts, counts)
    ] = rows
    return np.ascontiguousarray(runs.reshape(-1, run_length).T), run_offsets


def _split_into_tiles(indices: np.ndarray) -> list[np.ndarray]:
    """Split ``indices`` column-wise into small tiles and trim the excess padding from each."""
    n_tiles = 1 + np.count_nonzero(indices >= 0) // _INDICES_PER_TILE
    tiles = [
        tile for tile in np.array_split(narrowed(indices), n_tiles, axis=1) if tile.size
    ]
    return [tile[: (tile >= 0).sum(0).max(initial=1)].copy() for tile in tiles]


def _unflatten_weights(
    layers: Sequence[int], flat: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return per-layer (weight matrix, bias) views into a flat vector in MLlib's weight layout."""
    views = []
    for n_in, n_out in pairwise(layers):
        layer_params, flat = np.split(flat, [(n_in + 1) * n_out])
        views.append(
            (layer_params[:-n_out].reshape(n_in, n_out), layer_params[-n_out:])
        )
    return views


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.reciprocal(values, out=values)


def _allocate_tile_buffers(
    tiles: Sequence[np.ndarray], width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return an uninitialized matrix with one row per column of ``tiles``, and a view per tile."""
    bounds = np.cumsum([0, *(tile.shape[1] for tile in tiles)])
    buffer = np.empty((bounds[-1], width))
    return buffer, [buffer[start:end] for start, end in pairwise(bounds)]


def _gather_sum(table: np.ndarray, tiles: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the rows of ``table`` indexed by each column of ``tiles``, ignoring -1 padding."""
    padded = np.vstack([table, np.zeros(table.shape[1])])
    sums, views = _allocate_tile_buffers(tiles, table.shape[1])
    for tile, view in zip(tiles, views, strict=True):
        gathered = padded.take(tile, axis=0).reshape(len(tile), -1)
        np.matmul(np.ones(len(tile)), gathered, out=view.ravel())
    return sums


def _sigmoid_of_sums(
    terms: np.ndarray, row_tiles: Sequence[np.ndarray], bias: np.ndarray
) -> np.ndarray:
    """Compute ``sigmoid(sum(terms) + bias)`` for each row.

    Uses ``exp(a + b) = exp(a) * exp(b)`` to exponentiate once per term instead of once per row.
    """
    if (
        np.abs(bias).max() + max(map(len, row_tiles)) * np.abs(terms).max(initial=0)
        > _MAX_EXPONENT
    ):
        return _sigmoid_in_place(_gather_sum(terms, row_tiles) + bias)
    factors = np.exp(-np.vstack([terms, np.zeros_like(bias)]))
    exp_bias = np.exp(bias)
    products, views = _allocate_tile_buffers(row_tiles, len(bias))
    for tile, view in zip(row_tiles, views, strict=True):
        np.multiply.reduce(factors.take(tile, axis=0), out=view)
    products += exp_bias
    return np.divide(exp_bias, products, out=products)


def _retain_scratch_memory() -> None:
    """Prime the allocator so that memory for temporary arrays is reused across blocks.

    The C allocator returns freed pages to the OS and has to fault them in again, unless a larger
    array has already been allocated and freed.
    """
    np.empty(_SCRATCH_BYTES, np.uint8)


def _totals(
    layers: Sequence[int], mirrored: bool, weights: np.ndarray, blocks: Iterator[tuple]
) -> Iterator[np.ndarray]:
    """Yield a partition's example count, summed cross-entropy loss and gradient as one vector."""
    _retain_scratch_memory()
    totals = np.zeros(2 + len(weights))
    (input_weights, input_bias), *dense_layers = _unflatten_weights(layers, weights)
    (grad_input_weights, grad_input_bias), *dense_grads = _unflatten_weights(
        layers, totals[2:]
    )
    # To compute mirrored examples, stack the first layer with a copy whose halves are swapped.
    shifts = (0, layers[0] // 2) if mirrored else (0,)
    stacked_weights = np.hstack(
        [np.roll(input_weights, shift, axis=0) for shift in shifts]
    )
    stacked_bias = np.tile(input_bias, len(shifts))
    grad_stacked = np.zeros(stacked_weights.size)
    flat_idx = np.arange(stacked_weights.size).reshape(stacked_weights.shape)
    for labels, columns, values, run_offsets, row_tiles, run_tiles in blocks:
        if mirrored:
            labels = np.column_stack([labels, 1 - labels]).ravel()
        terms = stacked_weights[columns] * values[:, None]
        if dense_layers:
            outputs = _sigmoid_of_sums(terms, row_tiles, stacked_bias)
        else:
            outputs = _gather_sum(terms, row_tiles) + stacked_bias
        # From here on, arrays have one column per example.
        outputs = outputs.reshape(len(labels), -1).T
        activations = []
        for matrix, bias in dense_layers:
            activations.append(_sigmoid_in_place(outputs) if activations else outputs)
            outputs = matrix.T @ activations[-1] + bias[:, None]
        logits = outputs - outputs.max(0)
        exp_logits = np.exp(logits)
        one_hot = np.arange(layers[-1])[:, None] == labels
        sum_exp = exp_logits.sum(0)
        totals[0] += len(labels)
        totals[1] += np.log(sum_exp).sum() - (logits * one_hot).sum()
        delta = exp_logits / sum_exp - one_hot
        for (matrix, _), (grad_matrix, grad_bias) in zip(
            dense_layers[::-1], dense_grads[::-1], strict=True
        ):
            activation = activations.pop()
            grad_matrix += activation @ delta.T
            grad_bias += delta.sum(1)
            delta = np.matmul(matrix, delta, out=np.empty_like(activation))
            delta *= activation
            delta *= np.subtract(1, activation, out=activation)
        grad_input_bias += delta @ np.ones(len(labels))
        grad_runs = _gather_sum(delta.T.reshape(-1, len(stacked_bias)), run_tiles)
        grad_terms = np.add.reduceat(grad_runs, run_offsets) * values[:, None]
        grad_stacked += np.bincount(
            flat_idx[columns].ravel(), grad_terms.ravel(), stacked_weights.size
        )
    for shift, grad in zip(
        shifts, np.hsplit(grad_stacked[flat_idx], len(shifts)), strict=True
    ):
        grad_input_weights += np.roll(grad, -shift, axis=0)
    yield totals
