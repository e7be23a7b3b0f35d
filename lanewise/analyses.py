"""The five core analyses and their variants, run by name on an archive and two catalogue files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from lanewise.functions.players import EXTRA_ROLE_STATS, ROLE_STATS
from lanewise.models import prediction, roles
from lanewise.models.classifiers import Experiment, accuracy, naive_bayes
from lanewise.models.clustering import Points
from lanewise.operators.heroes import most_played
from lanewise.operators.lineups import radiant_win_lineups
from lanewise.sources import archive
from lanewise.sources.catalogues import deduplicate_entries, read_catalogue
from lanewise.sources.documents import rejections
from lanewise.sources.sinks import JobOutput
from lanewise.sources.workspace import cached, materialize

DEFAULT_ANALYSIS = "win_by_both_teams"
ARCHIVE_FORMATS = ("json", "parquet")


@dataclass(frozen=True)
class AnalysisInputs:
    """The archived matches and the raw entries of the hero and item catalogues."""

    matches: DataFrame
    hero_entries: DataFrame
    item_entries: DataFrame

    @property
    def heroes(self) -> DataFrame:
        """The hero catalogue, deduplicated by id."""
        return deduplicate_entries(self.hero_entries, "heroes")

    @property
    def items(self) -> DataFrame:
        """The item catalogue, deduplicated by id."""
        return deduplicate_entries(self.item_entries, "items")


def run_analysis(
    spark: SparkSession,
    matches_path: str,
    heroes_path: str,
    items_path: str,
    output_dir: str,
    analysis: str = DEFAULT_ANALYSIS,
    archive_format: str = "json",
    overwrite: bool = False,
) -> DataFrame:
    """Read the three inputs, run one of :data:`ANALYSES` and write its results to ``output_dir``.

    Returns the report of a hero analysis, the exported lineups, or one row with the input sizes and
    the test accuracy of a win model, whose ``predictions`` are also written. Malformed lines in a
    JSON archive are quarantined in ``unreadable_lines``.
    """
    if analysis not in ANALYSES:
        raise ValueError(
            f"unknown analysis {analysis!r}; choose from {', '.join(ANALYSES)}"
        )
    if archive_format not in ARCHIVE_FORMATS:
        raise ValueError(f"unknown archive format {archive_format!r}")
    output = JobOutput(spark, output_dir, overwrite)
    heroes = read_catalogue(spark, heroes_path, "heroes")
    items = read_catalogue(spark, items_path, "items")
    if archive_format == "parquet":
        matches = archive.read_parquet_archive(spark, matches_path)
    else:
        matches = _read_json_archive(spark, matches_path, output)
    return ANALYSES[analysis](AnalysisInputs(matches, heroes, items), output)


def build_role_report(
    matches: DataFrame,
    heroes: DataFrame,
    output: JobOutput,
    stats: Sequence[str] = ROLE_STATS,
    winners_only: bool = False,
) -> DataFrame:
    """Return each hero's role distribution, sorted by hero name.

    Also writes the distribution as CSV and a report of the cluster centres.
    """
    clusters = roles.fit_role_clusters(
        roles.extract_performances(matches, stats, winners_only), stats
    )
    hero_counts = materialize(clusters.tally("hero_id"))
    distribution = materialize(
        roles.with_role_names(
            roles.hero_cluster_distribution(clusters, heroes, hero_counts)
        )
    )
    columns = ["localized_name", "predicted_role", "percentage"]
    output.csv_file("hero_roles", distribution.select(*columns), order_by=columns)
    output.report("role_centres", roles.with_role_names(clusters.summary(hero_counts)))
    return distribution.withColumnRenamed("group_points", "role_points").orderBy(
        *columns
    )


def build_hero_cluster_report(
    matches: DataFrame, heroes: DataFrame, output: JobOutput
) -> DataFrame:
    """Return each hero's cluster distribution, sorted by hero name.

    Uses as many clusters as there are heroes and writes a report of the cluster centres.
    """
    clusters = Points.of(roles.extract_performances(matches), ROLE_STATS).cluster(
        heroes.count()
    )
    hero_counts = materialize(clusters.tally("hero_id"))
    output.report("cluster_centres", clusters.summary(hero_counts))
    return roles.hero_cluster_distribution(clusters, heroes, hero_counts).orderBy(
        "localized_name", "group_no"
    )


def write_experiment_results(experiment: Experiment, output: JobOutput) -> DataFrame:
    """Write an experiment's predictions and test accuracy, and return the written predictions."""
    predictions = output.table("predictions", experiment.predictions)
    output.report("accuracy", accuracy(predictions.filter("is_test")))
    return predictions


def _read_json_archive(spark: SparkSession, path: str, output: JobOutput) -> DataFrame:
    """Parse and materialize the archive once, since the analyses read it several times."""
    with cached(
        archive.parse_archive_lines(archive.read_json_lines(spark, path))
    ) as parsed:
        output.set_aside("unreadable_lines", rejections(parsed))
        return materialize(archive.explode_archive_matches(parsed))


def _most_played_heroes(inputs: AnalysisInputs, output: JobOutput) -> DataFrame:
    return output.report(
        "most_played_heroes", most_played(inputs.matches, inputs.heroes)
    )


def _hero_roles(
    inputs: AnalysisInputs, output: JobOutput, **variant: Sequence[str] | bool
) -> DataFrame:
    return build_role_report(inputs.matches, inputs.heroes, output, **variant)


def _hero_count_clusters(inputs: AnalysisInputs, output: JobOutput) -> DataFrame:
    return build_hero_cluster_report(inputs.matches, inputs.heroes, output)


def _paired_lineups(inputs: AnalysisInputs, output: JobOutput) -> DataFrame:
    return output.json_lines("paired_lineups", radiant_win_lineups(inputs.matches))


def _win_by_team(inputs: AnalysisInputs, output: JobOutput) -> DataFrame:
    return _summarize_experiment(
        inputs, prediction.predict_by_team(inputs.matches, inputs.heroes), output
    )


def _win_by_both_teams(
    inputs: AnalysisInputs, output: JobOutput, bayes: bool = False
) -> DataFrame:
    estimator = naive_bayes() if bayes else None
    matches, heroes = inputs.matches, inputs.heroes
    experiment = prediction.predict_by_both_teams(
        matches, heroes, estimator, radiant_wins_only=True
    )
    return _summarize_experiment(inputs, experiment, output)


def _win_by_items(inputs: AnalysisInputs, output: JobOutput) -> DataFrame:
    return _summarize_experiment(
        inputs, prediction.predict_by_items(inputs.matches, inputs.items), output
    )


def _summarize_experiment(
    inputs: AnalysisInputs, experiment: Experiment, output: JobOutput
) -> DataFrame:
    """Write an experiment's predictions and a one-row summary, and return the summary.

    Predictions and accuracy are null if the model had no data to train on.
    """
    is_trained = lit(experiment.model.classifier is not None)
    n_test = count_if("is_test")
    n_correct = count_if(col("is_test") & (col("prediction") == col("label")))
    prediction_or_null = when(is_trained, col("prediction"))
    predictions = experiment.predictions.withColumn("prediction", prediction_or_null)
    summary = output.table("predictions", predictions).agg(
        lit(inputs.matches.count()).cast("long").alias("n_matches"),
        lit(inputs.hero_entries.count()).cast("long").alias("n_heroes"),
        lit(inputs.item_entries.count()).cast("long").alias("n_items"),
        count("*").alias("n_examples"),
        n_test.alias("n_test"),
        n_correct.alias("n_correct"),
        when(is_trained, try_divide(n_correct, n_test)).alias("accuracy"),
    )
    return output.report("accuracy", summary)


ANALYSES: dict[str, Callable[[AnalysisInputs, JobOutput], DataFrame]] = {
    "most_played_heroes": _most_played_heroes,
    "hero_roles": _hero_roles,
    "winner_hero_roles": partial(_hero_roles, winners_only=True),
    "hero_roles_nine_stats": partial(_hero_roles, stats=ROLE_STATS + EXTRA_ROLE_STATS),
    "hero_count_clusters": _hero_count_clusters,
    "win_by_team": _win_by_team,
    "win_by_both_teams": _win_by_both_teams,
    "win_by_both_teams_bayes": partial(_win_by_both_teams, bayes=True),
    "win_by_items": _win_by_items,
    "paired_lineups": _paired_lineups,
}
