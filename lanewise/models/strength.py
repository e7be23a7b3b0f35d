"""Estimate each hero's effect on the odds of winning, controlling for allies and opponents.

The model is an L2-regularized logistic regression with no intercept: Radiant's log-odds is the sum
of its hero weights minus Dire's, and the penalty is half the sum of squared weights. With one
weight per hero the Hessian is small, so Newton's method reaches the exact optimum in a few passes
over the matches, whereas a gradient method needs dozens to approximate it.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, explode, lit

from lanewise.operators.lineups import drafts
from lanewise.operators.vocabulary import Vocabulary
from lanewise.sources.workspace import materialize, create_small_dataframe

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 100
# Convergence is quadratic: after a step this small the weights are accurate to about 12 digits.
STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-12


def hero_strengths(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return each catalogued hero's ``games`` and ``odds_factor`` (odds ratio; 1 is no effect)."""
    ids = np.array(Vocabulary.of(heroes).ids, np.int64)
    observations = materialize(
        drafts(matches.dropna(subset="radiant_win"), "radiant_win")
    )
    odds_ratios = np.exp(_fit_weights(observations, ids))
    strengths = create_small_dataframe(
        matches.sparkSession,
        list(zip(ids.tolist(), odds_ratios.tolist(), strict=True)),
        "hero_id long, odds_factor double",
    )
    picks = observations.select(explode(concat("radiant", "dire")).alias("hero_id"))
    return strengths.join(picks.groupBy("hero_id").count(), "hero_id", "left").select(
        "hero_id", coalesce("count", lit(0)).alias("games"), "odds_factor"
    )


def _fit_weights(observations: DataFrame, ids: np.ndarray) -> np.ndarray:
    """Run Newton's method from zero weights, halving and retrying steps that increase the loss."""
    best_weights = np.zeros(len(ids))
    step = np.zeros(len(ids))
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        weights = best_weights - step
        loss, gradient, hessian = _evaluate_objective(observations, ids, weights)
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            step /= 2
            continue
        best_weights = weights
        step = np.linalg.solve(hessian, gradient)
        best_loss = loss
        if np.all(np.abs(step) < STEP_TOLERANCE):
            return best_weights - step
    raise RuntimeError(f"hero strengths did not converge in {MAX_ITERATIONS} passes")


def _evaluate_objective(
    observations: DataFrame, ids: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularized loss, gradient and Hessian at ``weights`` in one pass."""
    size = len(weights)
    totals = (
        observations.mapInArrow(
            partial(_compute_partial_sums, ids, weights), "position long, value double"
        )
        .groupBy("position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    sums = np.zeros(1 + size + size * size)
    sums[totals["position"].to_numpy()] = totals["value"].to_numpy()
    loss = sums[0]
    gradient = sums[1 : 1 + size]
    hessian = sums[1 + size :].reshape(size, size)
    return loss + weights @ weights / 2, gradient + weights, hessian + np.identity(size)


def _compute_partial_sums(
    ids: np.ndarray, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's loss, gradient and Hessian, flattened into one sparse vector."""
    size = len(weights)
    sums = np.zeros(1 + size + size * size)
    for batch in batches:
        design = _build_design_matrix(batch, ids)
        labels = batch["radiant_win"].to_numpy(zero_copy_only=False)
        log_odds = design @ weights
        win_prob = np.exp(-np.logaddexp(0, -log_odds))
        loss = np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum()
        scaled = design * np.sqrt(win_prob * (1 - win_prob))[:, None]
        sums += np.concatenate(
            [[loss], (win_prob - labels) @ design, (scaled.T @ scaled).ravel()]
        )
    nonzero_idx = np.flatnonzero(sums)
    yield pa.record_batch({"position": nonzero_idx, "value": sums[nonzero_idx]})


def _build_design_matrix(batch: pa.RecordBatch, ids: np.ndarray) -> np.ndarray:
    """Build a matrix of Radiant picks minus Dire picks for each match and catalogued hero."""
    design = np.zeros((batch.num_rows, len(ids)))
    for team, sign in ((batch["radiant"], 1.0), (batch["dire"], -1.0)):
        columns = pc.index_in(team.flatten(), pa.array(ids))
        rows = team.value_parent_indices().filter(columns.is_valid())
        np.add.at(design, (rows.to_numpy(), columns.drop_null().to_numpy()), sign)
    return design
