"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative labels.

Trusted documents are the positives, and unlabelled text is a mix of both classes. Given the class
prior (the fraction of positives), the loss on negatives can be estimated from the losses on
unlabelled and trusted text. Training minimises this unbiased risk while keeping its negative-class
term non-negative (Kiryo et al., 2017). The prior is estimated from the score range with the highest
concentration of positives (best bin estimation; Garg et al., 2021).
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, floor, lit, pmod, tanh, xxhash64

from lanewise.llm.carrying import PAYLOAD_COLUMNS, packed, unpack_payload
from lanewise.llm.staging import broadcast_if_small, temporary_store
from lanewise.llm.tasks import Columns, map_column
from lanewise.llm.text_statistics import STATISTICS, compute_text_statistics

MIN_SCORE = 0.3
MAX_EXAMPLES = 50_000

_STEPS = 400
_LEARNING_RATE = 0.3
_MOMENTUM = 0.9
_WEIGHT_DECAY = 0.0005
# Floor on the scale, so that near-constant features are not amplified to unit variance.
_MIN_FEATURE_SCALE = 0.05
_INITIAL_PRIOR = 0.5
_SCORE_BINS = 1000
_PRIOR_RISK = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A logistic model on the text statistics, and the class ``prior`` used to train it."""

    weights: tuple[float, ...] = (0.0,) * len(STATISTICS)
    bias: float = 0.0
    prior: float = _INITIAL_PRIOR

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        trusted_ids: DataFrame,
        max_examples: int = MAX_EXAMPLES,
    ) -> QualityModel:
        """Fit a model on the output of :func:`compute_quality_features`.

        All rows count as unlabelled, and those in ``trusted_ids`` also count as positives. The
        weights are fitted on at most ``max_examples`` rows of each kind, sampled by a hash of the
        id; the prior is estimated on all rows. Null, duplicate and unknown trusted ids are ignored.
        With no trusted documents, the model scores every text 0.5.
        """
        with temporary_store(features.sparkSession) as store_temp:
            labels = store_temp(
                trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
            )
            examples = features.select("doc_id", *STATISTICS)
            examples = store_temp(
                examples.join(broadcast_if_small(labels), "doc_id", "left")
            )
            positives = _sample(examples.filter("trusted"), max_examples)
            if not len(positives):
                return cls()
            unlabelled = _sample(examples, max_examples)
            # Too low a prior shrinks all scores but keeps the ranking that prior estimation needs.
            initial_model = _minimise_risk(positives, unlabelled, _INITIAL_PRIOR)
            return _minimise_risk(
                positives,
                unlabelled,
                _estimate_class_prior(examples, initial_model.score()),
            )

    def score(self) -> Column:
        """Return the probability that a document is high quality.

        The expression reads the columns produced by :func:`compute_quality_features`.
        """
        terms = map(operator.mul, map(col, STATISTICS), self.weights)
        return (1 + tanh(sum(terms, lit(self.bias)) / 2)) / 2


def compute_quality_features(
    documents: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and the model's features, the statistics of each row's full ``text``.

    A null text is treated as empty. Each row is processed independently, regardless of its id and
    other columns, and empty input returns no rows.
    """

    def compute_batch(batch: pa.Table) -> Columns:
        return dict(
            zip(STATISTICS, compute_text_statistics(batch["text"]).T, strict=True)
        )

    feature_schema = ", ".join(f"{name} float" for name in STATISTICS)
    return map_column(documents, "text", compute_batch, feature_schema, keep_cols)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score``, with all columns unchanged."""
    features = compute_quality_features(packed(documents), PAYLOAD_COLUMNS)
    return unpack_payload(features.filter(model.score() >= min_score), documents)


def _sample(examples: DataFrame, size: int) -> np.ndarray:
    """Return the features of the ``size`` rows whose ids hash to the lowest buckets.

    Rows in much higher buckets are filtered out first to avoid sorting them.
    """
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(examples.count(), 1)))
    sampled = (
        examples.filter(hash_bucket < 2 * size + 100)
        .orderBy(hash_bucket, *STATISTICS)
        .limit(size)
    )
    return np.column_stack(sampled.select(*STATISTICS).toArrow().columns).astype(float)


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Minimise the non-negative PU risk under the sigmoid loss by gradient descent."""
    mean = positives.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), _MIN_FEATURE_SCALE)
    x_positive, x_unlabelled = (
        np.column_stack([(features - mean) / scale, np.ones(len(features))])
        for features in (positives, unlabelled)
    )
    weights = np.zeros(x_positive.shape[1])
    velocity = 0.0
    decay = np.append(np.full(len(mean), _WEIGHT_DECAY), 0.0)
    for step in range(_STEPS):
        loss_on_positives, grad_on_positives = _negative_class_loss(x_positive, weights)
        loss_on_unlabelled, grad_on_unlabelled = _negative_class_loss(
            x_unlabelled, weights
        )
        negative_risk_grad = grad_on_unlabelled - prior * grad_on_positives
        if loss_on_unlabelled >= prior * loss_on_positives:
            # A row's positive- and negative-class losses sum to 1, so their gradients are opposite.
            grad = negative_risk_grad - prior * grad_on_positives
        else:
            # A risk below zero indicates overfitting, so take a gradient ascent step on it.
            grad = -negative_risk_grad
        velocity = _MOMENTUM * velocity + grad + decay * weights
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * velocity
    unscaled_weights = weights[:-1] / scale
    return QualityModel(
        tuple(unscaled_weights.tolist()),
        float(weights[-1] - unscaled_weights @ mean),
        prior,
    )


def _negative_class_loss(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss with all rows labelled negative (their mean score) and its gradient."""
    scores = (1 + np.tanh(features @ weights / 2)) / 2
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _estimate_class_prior(examples: DataFrame, score: Column) -> float:
    """Estimate the class prior by best bin estimation.

    The estimate is the fraction of all rows above a score threshold divided by the fraction of
    trusted rows above it, at the threshold that minimises this ratio's upper confidence bound.
    """
    by_score = examples.groupBy(floor(score * _SCORE_BINS).alias("bin"))
    bins = sorted(by_score.agg(count("*"), count("trusted")).collect(), reverse=True)
    counts_above = np.cumsum(np.array(bins)[:, 1:], axis=0)
    unlabelled_fraction, positive_fraction = (
        counts_above[counts_above[:, 1] > 0] / counts_above[-1]
    ).T
    confidence_margin = np.sqrt(
        math.log(4 / _PRIOR_RISK) / (2 * counts_above[-1])
    ).sum()
    best_bin = np.argmin((unlabelled_fraction + confidence_margin) / positive_fraction)
    return float(unlabelled_fraction[best_bin] / positive_fraction[best_bin])
