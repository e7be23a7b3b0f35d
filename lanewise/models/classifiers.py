"""Win prediction classifiers and their evaluation on held-out matches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    MultilayerPerceptronClassifier,
    NaiveBayes,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, try_divide

from lanewise.functions.sampling import is_test_match
from lanewise.models.forest import predict_forest_probability
from lanewise.models.perceptron import fit_sparse, needs_sparse_fit
from lanewise.models.training import prepare_training_set
from lanewise.operators.vocabulary import Vocabulary
from lanewise.sources.workspace import materialize

# Default hyperparameters for the win models.
MODEL_SEED = 1234
PERCEPTRON_SETTINGS = {"blockSize": 64, "maxIter": 100, "tol": 1e-4, "seed": MODEL_SEED}
TEAM_HIDDEN_LAYERS = (10, 10)
MATCHUP_HIDDEN_LAYERS = (15,)
FOREST_SETTINGS = {
    "numTrees": 256,
    "maxDepth": 10,
    "impurity": "gini",
    "seed": MODEL_SEED,
}
# The forest stores a weight and a node id per row and tree: several kilobytes per training row.
MAX_FOREST_ROWS = 1_000_000

DEFAULT_WIN_PROBABILITY = 0.5


def team_perceptron(heroes: Vocabulary) -> Estimator:
    """Build a multilayer perceptron over one team's hero counts."""
    layers = [len(heroes), *TEAM_HIDDEN_LAYERS, 2]
    return MultilayerPerceptronClassifier(layers=layers, **PERCEPTRON_SETTINGS)


def matchup_perceptron(heroes: Vocabulary) -> Estimator:
    """Build a multilayer perceptron over both teams' hero counts."""
    layers = [2 * len(heroes), *MATCHUP_HIDDEN_LAYERS, 2]
    return MultilayerPerceptronClassifier(layers=layers, **PERCEPTRON_SETTINGS)


def naive_bayes() -> Estimator:
    """Build a multinomial naive Bayes classifier with Laplace smoothing."""
    return NaiveBayes(modelType="multinomial", smoothing=1.0)


def item_forest() -> Estimator:
    """Build a random forest over item counts. Caching node ids avoids repeated tree traversals."""
    return RandomForestClassifier(cacheNodeIds=True, **FOREST_SETTINGS)


@dataclass(frozen=True)
class WinModel:
    """A fitted classifier. Without training data it is None, and every win probability is 0.5."""

    classifier: ProbabilisticClassificationModel | None

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        examples: DataFrame,
        max_rows: int | None = None,
        mirrored: bool = False,
    ) -> WinModel:
        """Fit on (match_id, label, features) rows, downsampled to about ``max_rows`` if given.

        Set ``mirrored`` only if every matchup appears in both team orders, as a win and as a loss.
        The model is the same, but a large perceptron can then share computation within each pair.
        """
        train_df = examples.select("match_id", "label", "features")
        if max_rows is None and needs_sparse_fit(estimator, train_df):
            return cls(fit_sparse(estimator, train_df, mirrored).copy())
        is_single_pass = isinstance(estimator, NaiveBayes) and max_rows is None
        if not is_single_pass:
            train_df = prepare_training_set(train_df, max_rows)
        first_row = train_df.first()
        if first_row is None or first_row.features.size == 0:
            return cls(None)
        # Copy to drop the training summary, which holds the session and is not always serializable.
        return cls(estimator.fit(train_df).copy())

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``win_probability`` and the predicted label, ``prediction``."""
        scored_df = df
        probability = lit(DEFAULT_WIN_PROBABILITY)
        forest_probability = predict_forest_probability(
            df.sparkSession, self.classifier
        )
        if forest_probability is not None:
            probability = forest_probability
        elif self.classifier is not None:
            scored_df = self.classifier.transform(df)
            # A model trained only on losses has no probability entry for the win class.
            probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
        result_df = scored_df.select(
            *df.drop("features").columns, probability.alias("win_probability")
        )
        return result_df.withColumn(
            "prediction", (col("win_probability") > DEFAULT_WIN_PROBABILITY).cast("int")
        )


@dataclass(frozen=True)
class Experiment:
    """A fitted model and its ``predictions`` for both splits, distinguished by ``is_test``."""

    model: WinModel
    predictions: DataFrame


def run_holdout_experiment(
    estimator: Estimator,
    examples: DataFrame,
    max_rows: int | None = None,
    mirrored: bool = False,
) -> Experiment:
    """Train on about 70% of the matches and score every example. No match is in both splits."""
    split_df = materialize(examples.withColumn("is_test", is_test_match()))
    model = WinModel.fit(
        estimator, split_df.filter(~col("is_test")), max_rows, mirrored
    )
    return Experiment(model, model.score(split_df))


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_test``, ``n_correct``, ``accuracy`` and ``error`` for each group."""
    counts = predictions.groupBy(*group_cols).agg(
        count("*").alias("n_test"),
        count_if(col("prediction") == col("label")).alias("n_correct"),
    )
    return counts.select(
        "*",
        try_divide("n_correct", "n_test").alias("accuracy"),
        try_divide(col("n_test") - col("n_correct"), "n_test").alias("error"),
    )
