"""Tests that large training sets stay sparse and produce the same perceptron as MLlib."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from lanewise.models import perceptron
from lanewise.models.classifiers import PERCEPTRON_SETTINGS, WinModel
from lanewise.models.matchups import MatchupModel
from lanewise.operators.lineups import decided_drafts
from lanewise.sources.paths import SharedPath
from tests.support.records import make_catalogue, make_match, make_df

MATCHES_WITH_75_PCT_WIN_RATE = [
    make_match(n, [1], [2], radiant_win=n % 4 > 0) for n in range(40)
]


def make_synthetic_examples(spark):
    """Build sparse, dense and empty examples in full blocks, since MLlib weights blocks equally."""
    rng = np.random.default_rng(3)
    features = rng.choice([0, 0, 0, 0, 1, 1, 2, 0.5], (640, 6))
    labels = features @ [1, -1, 2, -2, 0, 0] + rng.normal(size=len(features)) > 0

    def to_vector(i, row):
        return (
            Vectors.sparse(6, row.nonzero()[0], row[row != 0])
            if i % 3
            else Vectors.dense(row)
        )

    rows = [(i, int(labels[i]), to_vector(i, row)) for i, row in enumerate(features)]
    return spark.createDataFrame(rows, ["match_id", "label", "features"])


@pytest.mark.parametrize("layers", [[6, 15, 2], [6, 4, 3, 2]])
def test_sparse_training_matches_mllib_weights_without_dense_cache(
    spark, monkeypatch, layers
):
    examples_df = make_synthetic_examples(spark)
    estimator = MultilayerPerceptronClassifier(
        layers=layers, **PERCEPTRON_SETTINGS
    ).setMaxIter(10)
    expected = WinModel.fit(estimator, examples_df).classifier.weights.toArray()
    row_counts = []
    original_fit = MultilayerPerceptronClassifier._fit

    def spy_fit(self, df):
        row_counts.append(df.count())
        return original_fit(self, df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "_fit", spy_fit)
    monkeypatch.setattr(perceptron, "MAX_DENSE_BYTES", 1000)
    actual = WinModel.fit(estimator, examples_df).classifier

    assert actual.weights.toArray() == pytest.approx(expected, abs=1e-6)
    assert set(row_counts) == {1}


def test_sparse_trained_model_can_be_saved_and_reloaded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(perceptron, "MAX_DENSE_BYTES", 0)
    drafts_df = decided_drafts(
        make_df(spark, "match_archive", MATCHES_WITH_75_PCT_WIN_RATE)
    )
    model = MatchupModel.fit(drafts_df, make_df(spark, "heroes", make_catalogue(1, 2)))

    model.save(SharedPath(spark, tmp_path))

    scores = (
        MatchupModel.load(SharedPath(spark, tmp_path)).score_drafts(drafts_df).collect()
    )
    assert [row.radiant_win_probability for row in scores] == pytest.approx(
        [0.75] * 40, abs=0.01
    )


def test_matches_are_packed_once_and_mirrored_during_training(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(n, *rng.integers(0, 7, (2, 3)).tolist(), n % 3 > 0) for n in range(320)]
    drafts_df = spark.createDataFrame(
        rows, ["match_id", "radiant", "dire", "radiant_win"]
    )
    heroes_df = make_df(spark, "heroes", make_catalogue(1, 2, 3, 4, 5))
    estimator = MultilayerPerceptronClassifier(
        layers=[10, 15, 2], **PERCEPTRON_SETTINGS
    )
    expected = MatchupModel.fit(
        drafts_df, heroes_df, estimator.setMaxIter(10)
    ).model.classifier
    row_counts = []
    original_packed = perceptron.packed

    def spy_packed(examples_df, *args):
        row_counts.append(examples_df.count())
        return original_packed(examples_df, *args)

    monkeypatch.setattr(perceptron, "packed", spy_packed)
    monkeypatch.setattr(perceptron, "MAX_DENSE_BYTES", 0)
    actual = MatchupModel.fit(drafts_df, heroes_df, estimator).model.classifier

    assert actual.weights.toArray() == pytest.approx(
        expected.weights.toArray(), abs=1e-6
    )
    assert row_counts == [len(rows)]


def pack_winning_lineups(lineups):
    schema = pa.schema(
        {
            "label": pa.int32(),
            "indices": pa.list_(pa.int32()),
            "values": pa.list_(pa.float64()),
        }
    )
    rows = [
        {"label": 1, "indices": lineup, "values": [1.0] * len(lineup)}
        for lineup in lineups
    ]
    return perceptron._block(pa.RecordBatch.from_pylist(rows, schema))


def test_oversized_lineup_does_not_pad_all_rows():
    *_, row_tiles, _ = pack_winning_lineups(
        [list(range(30))] + [list(range(10))] * 4999
    )

    assert sum(tile.size for tile in row_tiles) < 13 * 5000


@pytest.mark.parametrize("scale", [1, 1000])
@pytest.mark.parametrize("lineups", [[[0, 1, 2, 3], [], [1, 2], [3]], [[], []]])
def test_loss_and_gradient_are_correct_for_large_weights_and_empty_vectors(
    scale, lineups
):
    weights = np.random.default_rng(5).normal(size=23) * np.repeat([scale, 1], [12, 11])
    win_vectors = np.array([np.isin(range(4), lineup) for lineup in lineups])
    features = np.vstack([win_vectors, np.roll(win_vectors, 2, axis=1)])
    labels = np.repeat([1, 0], len(win_vectors))

    def loss(params):
        hidden = (
            1 + np.tanh((features @ params[:12].reshape(4, 3) + params[12:15]) / 2)
        ) / 2
        logits = (hidden @ params[15:21].reshape(3, 2) + params[21:]).T
        return (np.logaddexp(*logits) - np.choose(labels, logits)).sum()

    (actual,) = perceptron._totals(
        [4, 3, 2], True, weights, [pack_winning_lineups(lineups)]
    )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(23)
    ]
    assert actual == pytest.approx(
        [len(labels), loss(weights), *numerical_gradient], abs=1e-7
    )
