"""Test that batched random forest scoring returns the same probabilities as MLlib."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from lanewise.models.classifiers import WinModel


def test_batch_scoring_exactly_matches_mllib_probabilities(spark, monkeypatch):
    counts = [pmod(xxhash64("id", lit(item)), lit(4)) for item in range(8)]
    label = (counts[0] + counts[1] + col("id") % 3 > 4).cast("int").alias("label")
    df = spark.range(600).select(
        "id", label, array_to_vector(array(counts)).alias("features")
    )
    forest = RandomForestClassifier(numTrees=12, maxDepth=6, seed=1).fit(df).copy()
    expected = {row.id: row.probability[1] for row in forest.transform(df).collect()}
    monkeypatch.setattr(forest, "transform", lambda _: pytest.fail("scored row by row"))

    scored_df = WinModel(forest).score(df)

    assert dict(scored_df.select("id", "win_probability").collect()) == expected
