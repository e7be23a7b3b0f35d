"""Out-of-sample evaluation of the models that predict a win from both lineups."""

from functools import reduce
from itertools import product

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from lanewise.functions.players import explode_sides, side_won
from lanewise.functions.sampling import match_fold
from lanewise.functions.times import week_start
from lanewise.models.classifiers import (
    DEFAULT_WIN_PROBABILITY,
    WinModel,
    accuracy,
    matchup_perceptron,
    naive_bayes,
)
from lanewise.models.examples import mirrored_examples
from lanewise.models.matchups import MatchupModel
from lanewise.models.training import fit_concurrently
from lanewise.operators.heroes import filter_catalogued_heroes
from lanewise.operators.lineups import decided_drafts
from lanewise.operators.vocabulary import Vocabulary
from lanewise.sources.workspace import broadcast_if_small, materialize

# Round probabilities before comparing them so that floating-point error does not break ties.
_TIE_DECIMALS = 9


def cross_validate(
    matches: DataFrame,
    heroes: DataFrame,
    estimators: dict[str, Estimator] | None = None,
    n_folds: int = 3,
) -> DataFrame:
    """Return out-of-fold Radiant win probabilities for each match with a known outcome.

    Each row has its ``fold`` and one ``<name>_probability`` column per model. By default the
    perceptron and naive Bayes are compared.
    """
    vocabulary = Vocabulary.of(heroes)
    if estimators is None:
        estimators = {
            "perceptron": matchup_perceptron(vocabulary),
            "bayes": naive_bayes(),
        }
    drafts = materialize(
        decided_drafts(matches).withColumn("fold", match_fold(n_folds))
    )
    examples = mirrored_examples(drafts, vocabulary)

    def fit_fold(setting: tuple[str, int]) -> MatchupModel:
        name, fold = setting
        training_df = examples.filter(col("fold") != fold)
        model = WinModel.fit(estimators[name].copy(), training_df, mirrored=True)
        return MatchupModel(vocabulary, model)

    settings = list(product(estimators, range(n_folds)))
    models = dict(
        zip(
            settings,
            fit_concurrently(matches.sparkSession, fit_fold, settings),
            strict=True,
        )
    )

    def score_fold(fold: int) -> DataFrame:
        scored_df = drafts.filter(col("fold") == fold)
        for name in estimators:
            scored_df = models[name, fold].score(scored_df, "radiant", "dire")
            scored_df = scored_df.withColumnRenamed(
                "win_probability", f"{name}_probability"
            )
        return scored_df.drop("radiant", "dire")

    return reduce(DataFrame.unionByName, map(score_fold, range(n_folds)))


def fold_accuracies(scores: DataFrame) -> DataFrame:
    """Compute accuracy and error per ``model`` and ``fold`` from :func:`cross_validate` output."""
    probabilities = [
        col(column).alias(column.removesuffix("_probability"))
        for column in scores.columns
        if column.endswith("_probability")
    ]
    predictions = scores.unpivot(
        ["fold", "radiant_win"], probabilities, "model", "chance"
    ).select(
        "model",
        "fold",
        col("radiant_win").alias("label"),
        (col("chance") >= DEFAULT_WIN_PROBABILITY).alias("prediction"),
    )
    return accuracy(predictions, "model", "fold")


def best_model(accuracies: DataFrame) -> DataFrame:
    """Return the single model with the highest mean accuracy in :func:`fold_accuracies` output."""
    means = accuracies.groupBy("model").agg(avg("accuracy").alias("mean_accuracy"))
    return means.orderBy(desc("mean_accuracy"), "model").limit(1)


def calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the mean predicted probability and observed win rate per ``win_probability`` bin."""
    bin_index = least(floor(col("win_probability") * n_bins), lit(n_bins - 1))
    return predictions.groupBy((bin_index / n_bins).alias("from_probability")).agg(
        count("*").alias("n_examples"),
        avg("win_probability").alias("predicted_rate"),
        avg("label").alias("win_rate"),
    )


def backtest(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Compute the weekly accuracy and log loss of naive Bayes trained on all preceding weeks.

    On mirrored examples the class priors and per-class totals cancel, leaving one weight per hero,
    ``log((wins + 1) / (losses + 1))``. Radiant's log-odds is the sum of its weights minus Dire's.
    Cumulative sums over the weeks therefore give every week's model from a single aggregation.
    """
    drafts = materialize(decided_drafts(matches, week_start()))
    weights = broadcast_if_small(_expanding_window_weights(drafts, heroes))

    def sum_weights(team: str) -> Column:
        def add_weight(acc: Column, hero_id: Column) -> Column:
            return acc + coalesce(try_element_at("weights", hero_id), lit(0.0))

        return aggregate(team, lit(0.0), add_weight)

    log_odds = col("log_odds")
    favours_radiant = (
        F.round(1 / (1 + exp(-log_odds)), _TIE_DECIMALS) >= DEFAULT_WIN_PROBABILITY
    )
    negative_margin = when(col("radiant_win"), -log_odds).otherwise(log_odds)
    log_loss = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    weekly_metrics = (
        drafts.join(weights, "week_start", "left")
        .withColumn("log_odds", sum_weights("radiant") - sum_weights("dire"))
        .groupBy("week_start")
        .agg(
            count("*").alias("n_test"),
            avg((favours_radiant == col("radiant_win")).cast("int")).alias("accuracy"),
            avg(log_loss).alias("log_loss"),
        )
    )
    training_window = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_train = F.sum("n_test").over(training_window).alias("n_train")
    results = weekly_metrics.select(
        "week_start", n_train, "n_test", "accuracy", "log_loss"
    )
    return results.dropna(subset="n_train")


def _expanding_window_weights(drafts: DataFrame, heroes: DataFrame) -> DataFrame:
    """Return one row per week, mapping each hero played to its weight from preceding weeks."""
    won = side_won()
    weekly_counts = (
        drafts.select("week_start", "radiant_win", explode_sides("team"))
        .withColumn("hero_id", explode("team"))
        .groupBy("week_start", "hero_id")
        .agg(count_if(won).alias("wins"), count_if(~won).alias("losses"))
    )
    hero_window = Window.partitionBy("hero_id").orderBy("week_start")
    wins, losses = (
        F.sum(column).over(hero_window) - col(column) for column in ("wins", "losses")
    )
    return (
        filter_catalogued_heroes(weekly_counts, heroes)
        .withColumn("weight", log((wins + 1) / (losses + 1)))
        .groupBy("week_start")
        .agg(
            map_from_entries(collect_list(struct("hero_id", "weight"))).alias("weights")
        )
    )
