"""Test the document quality classifier, trained with positive-unlabelled (PU) learning."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from lanewise.llm import quality, queries
from lanewise.llm.quality import (
    QualityModel,
    drop_low_quality,
    compute_quality_features,
)
from tests.llm.support import documents, random_text
from tests.support.learning import sigmoid
from tests.support.records import read_stored_rows


def trusted(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_held_out_predictions_meet_minimum_recall(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(large_dir, "labels")
    }

    rows = queries.quality_scores(spark, large_dir).collect()

    assert len(rows) == len(read_stored_rows(large_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.3)
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_training_ignores_negative_and_held_out_labels(spark, sample_dir):
    corpus = queries.read_corpus_table(spark, sample_dir, "documents")
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    modified_quality = when(is_held_out, 1 - col("quality")).when(
        col("quality") == 1, 1
    )

    model = queries.fit_quality_model(compute_quality_features(corpus), labels)

    modified_labels = labels.withColumn("quality", modified_quality)
    assert (
        queries.fit_quality_model(compute_quality_features(corpus), modified_labels)
        == model
    )


def test_estimates_prior_and_drops_low_quality_with_bounded_sample(spark):
    high_quality = [(n, random_text(n, 40 + n % 90)) for n in range(600)] + [
        (None, random_text(0, 100_000))
    ]
    # Synthetic low-quality text: all caps with exclamation marks, or a single repeated word.
    low_quality = [
        (n, random_text(n, 60).upper().replace(" ", "!! ")) for n in range(600, 800)
    ]
    low_quality += [(n, f"{random_text(n, 1)} " * 70) for n in range(800, 1000)]
    input_df = documents(spark, high_quality + high_quality[:2] + low_quality)

    model = QualityModel.fit(
        compute_quality_features(input_df),
        trusted(spark, [*range(0, 600, 2), 0, None, -5]),
        400,
    )

    assert model.prior == pytest.approx(0.6, abs=0.03)
    assert drop_low_quality(input_df, model).collect() == input_df.collect()[:603]


def test_negative_class_risk_stays_non_negative():
    rng = np.random.default_rng(1)
    positives = rng.normal(size=(15, 12))
    unlabelled = rng.normal(size=(40, 12))

    model = quality._minimise_risk(positives, unlabelled, 0.9)

    mean_positive_score, mean_unlabelled_score = (
        sigmoid(features @ model.weights + model.bias).mean()
        for features in (positives, unlabelled)
    )
    assert mean_unlabelled_score - 0.9 * mean_positive_score > -0.01


def test_scores_default_to_half_without_trusted_documents(spark):
    features_df = compute_quality_features(
        documents(spark, [(1, None), (2, ""), (None, "a")])
    )

    model = QualityModel.fit(features_df, trusted(spark, []))

    assert features_df.select(model.score()).collect() == [(0.5,)] * 3
    assert features_df.take(2)[0][1:] == features_df.take(2)[1][1:]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])

    assert drop_low_quality(
        empty_df,
        QualityModel.fit(compute_quality_features(empty_df), trusted(spark, [1])),
    ).isEmpty()
