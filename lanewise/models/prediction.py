"""Win prediction from one lineup, both lineups, or a player's items.

Each prediction function trains its default classifier unless an ``estimator`` is provided.
"""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lanewise.models.classifiers import (
    MAX_FOREST_ROWS,
    Experiment,
    WinModel,
    run_holdout_experiment,
    item_forest,
    matchup_perceptron,
    team_perceptron,
)
from lanewise.models.examples import (
    item_examples,
    item_vocabulary,
    pooled_matchup_examples,
    team_examples,
)
from lanewise.operators.lineups import team_size
from lanewise.operators.vocabulary import Vocabulary
from lanewise.sources.workspace import create_small_dataframe

EMPTY_SLOT_NAME = "(empty slot)"


def predict_by_team(
    matches: DataFrame, heroes: DataFrame, estimator: Estimator | None = None
) -> Experiment:
    """Predict each team's result from its own heroes alone."""
    vocabulary = Vocabulary.of(heroes)
    examples = team_examples(matches, vocabulary).withColumn(
        "n_players", team_size("team")
    )
    return run_holdout_experiment(
        estimator or team_perceptron(vocabulary), examples.drop("team")
    )


def predict_by_both_teams(
    matches: DataFrame,
    heroes: DataFrame,
    estimator: Estimator | None = None,
    radiant_wins_only: bool = False,
) -> Experiment:
    """Predict whether the first of two lineups wins, using each match in both team orders."""
    vocabulary = Vocabulary.of(heroes)
    examples = pooled_matchup_examples(matches, vocabulary, radiant_wins_only)
    return run_holdout_experiment(
        estimator or matchup_perceptron(vocabulary), examples, mirrored=True
    )


def predict_by_items(
    matches: DataFrame,
    items: DataFrame,
    estimator: Estimator | None = None,
    max_training_rows: int | None = MAX_FOREST_ROWS,
) -> Experiment:
    """Predict each player's result from their final inventory.

    The training set is capped at roughly ``max_training_rows`` labelled rows; None disables the
    cap. All players are scored regardless.
    """
    examples = item_examples(matches, item_vocabulary(items))
    return run_holdout_experiment(
        estimator or item_forest(), examples, max_training_rows
    )


def item_importances(forest: WinModel, items: DataFrame) -> DataFrame:
    """Return each item's impurity-based feature importance and its 1-based rank.

    The empty slot is ranked as an item. Importances sum to 1, or are all 0 if there are no splits.
    """
    item_ids = item_vocabulary(items).ids
    importances = [0.0] * len(item_ids)
    if forest.classifier is not None:
        importances = forest.classifier.featureImportances.toArray().tolist()
    ranked = sorted(zip(item_ids, importances, strict=True), key=lambda pair: -pair[1])
    importances_df = create_small_dataframe(
        items.sparkSession,
        [(rank, *pair) for rank, pair in enumerate(ranked, start=1)],
        "place int, id long, importance double",
    )
    return importances_df.join(items, "id", "left").select(
        "place",
        col("id").alias("item_id"),
        coalesce("name", lit(EMPTY_SLOT_NAME)).alias("name"),
        "importance",
    )
