"""Training, evaluation and scoring jobs for the win prediction models.

The ``win_by_*`` jobs train on about 70% of the matches and return a prediction for every example.
They write these to ``predictions``, and the test accuracy and error to ``accuracy.json``.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewise.analyses import write_experiment_results
from lanewise.models import matchups, prediction, validation
from lanewise.models.classifiers import MAX_FOREST_ROWS, accuracy, naive_bayes
from lanewise.models.matchups import MatchupModel
from lanewise.operators.lineups import decided_drafts
from lanewise.sources.sinks import JobOutput
from lanewise.sources.tables import read_tables


def win_by_team(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Train and evaluate a perceptron that predicts a team's win from its own heroes."""
    output = JobOutput(spark, output_dir, overwrite)
    experiment = prediction.predict_by_team(
        *read_tables(spark, data_dir, "match_archive", "heroes")
    )
    return write_experiment_results(experiment, output).drop("win_probability")


def win_by_both_teams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Train and evaluate a perceptron on both lineups, using only matches that Radiant won."""
    output = JobOutput(spark, output_dir, overwrite)
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    experiment = prediction.predict_by_both_teams(
        matches, heroes, radiant_wins_only=True
    )
    return write_experiment_results(experiment, output).drop(
        "n_players", "win_probability"
    )


def win_by_both_teams_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Train and evaluate the two-lineup model using naive Bayes, which fits in a single pass."""
    output = JobOutput(spark, output_dir, overwrite)
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    experiment = prediction.predict_by_both_teams(
        matches, heroes, naive_bayes(), radiant_wins_only=True
    )
    return write_experiment_results(experiment, output).drop("n_players")


def win_by_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    max_training_rows: int | None = MAX_FOREST_ROWS,
) -> DataFrame:
    """Train and evaluate a random forest that predicts a player's win from their six item slots.

    Training sets larger than ``max_training_rows`` are sampled by match; None disables sampling.
    """
    output = JobOutput(spark, output_dir, overwrite)
    matches, items = read_tables(spark, data_dir, "match_archive", "shop_items")
    experiment = prediction.predict_by_items(
        matches, items, max_training_rows=max_training_rows
    )
    return write_experiment_results(experiment, output).drop("win_probability")


def item_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Rank items by feature importance in the random forest win model.

    Writes the model's test accuracy, which indicates how reliable the ranking is, to
    ``accuracy.json``.
    """
    matches, items = read_tables(spark, data_dir, "match_archive", "shop_items")
    output = JobOutput(spark, output_dir, overwrite)
    experiment = prediction.predict_by_items(matches, items)
    output.report("accuracy", accuracy(experiment.predictions.filter("is_test")))
    return prediction.item_importances(experiment.model, items).orderBy("place")


def win_model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Cross-validate the perceptron and naive Bayes on the same three folds of matches.

    Writes both models' probabilities per match to ``fold_scores``, accuracy and error per model and
    fold to ``fold_accuracy.json``, and the best model's name to ``best_model.json``.
    """
    matches, heroes = read_tables(spark, data_dir, "match_archive", "heroes")
    output = JobOutput(spark, output_dir, overwrite)
    scores = output.table("fold_scores", validation.cross_validate(matches, heroes))
    accuracies = validation.fold_accuracies(scores).orderBy("model", "fold")
    output.report(
        "best_model", validation.best_model(output.report("fold_accuracy", accuracies))
    )
    return scores


def win_model_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Evaluate the probability calibration of the two-lineup perceptron.

    Trains on matches won by either side, and writes ``predictions`` and ``accuracy.json``.
    Returns the predicted and observed win rates on the test set in ten probability bins.
    """
    output = JobOutput(spark, output_dir, overwrite)
    experiment = prediction.predict_by_both_teams(
        *read_tables(spark, data_dir, "match_archive", "heroes")
    )
    test_predictions = write_experiment_results(experiment, output).filter("is_test")
    return validation.calibration(test_predictions).orderBy("from_probability")


def win_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest of naive Bayes, training on the weeks before each test week."""
    return validation.backtest(*read_tables(spark, data_dir, "match_archive", "heroes"))


def score_open_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Predict Radiant's win probability for matches with a summary but no archived outcome.

    Saves the model to ``win_model``, reloads it and writes its scores to ``open_match_scores``.
    """
    matches, summaries, heroes = _read_draft_tables(spark, data_dir)
    output = JobOutput(spark, output_dir, overwrite)
    MatchupModel.fit(decided_drafts(matches), heroes).save(
        output.folder / "win_model", overwrite
    )
    model = MatchupModel.load(output.folder / "win_model")
    scores = model.score_drafts(matchups.get_pending_drafts(summaries, matches))
    return output.table("open_match_scores", scores)


def next_pick_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top three heroes by predicted win probability for each incomplete draft."""
    matches, summaries, heroes = _read_draft_tables(spark, data_dir)
    return matchups.suggest_picks(
        MatchupModel.fit(decided_drafts(matches), heroes), summaries
    )


def _read_draft_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "match_archive", "match_summaries", "heroes")
