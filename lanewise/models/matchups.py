"""A persistable matchup win model, used to score pending drafts and recommend picks."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    array_size,
    col,
    desc,
    explode,
    when,
)

from lanewise.functions.players import NO_HERO, explode_sides, side_heroes
from lanewise.models.classifiers import WinModel, matchup_perceptron
from lanewise.models.examples import mirrored_examples, with_matchup_features
from lanewise.operators.lineups import latest_drafts
from lanewise.operators.ordering import top_k
from lanewise.operators.versions import latest_matches
from lanewise.operators.vocabulary import Vocabulary
from lanewise.sources.paths import SharedPath
from lanewise.sources.workspace import materialize


@dataclass(frozen=True)
class MatchupModel:
    """A win model and the hero vocabulary used to encode its features."""

    heroes: Vocabulary
    model: WinModel

    @classmethod
    def fit(
        cls, drafts: DataFrame, heroes: DataFrame, estimator: Estimator | None = None
    ) -> MatchupModel:
        """Train on drafts with ``match_id`` and ``radiant_win``, using a perceptron by default."""
        vocabulary = Vocabulary.of(heroes)
        materialized_drafts = materialize(
            drafts.select("match_id", "radiant", "dire", "radiant_win")
        )
        examples = mirrored_examples(materialized_drafts, vocabulary)
        estimator = estimator or matchup_perceptron(vocabulary)
        return cls(vocabulary, WinModel.fit(estimator, examples, mirrored=True))

    @staticmethod
    def is_saved(model_dir: SharedPath) -> bool:
        """Return whether a :meth:`save` to ``model_dir`` completed."""
        return (model_dir / "_SUCCESS").exists()

    @classmethod
    def load(cls, model_dir: SharedPath) -> MatchupModel:
        """Load the model saved in ``model_dir``."""
        stages = PipelineModel.load(str(model_dir / "classifier")).stages
        hero_ids = json.loads((model_dir / "hero_ids.json").read_text())
        return cls(Vocabulary(tuple(hero_ids)), WinModel(stages[0] if stages else None))

    def save(self, model_dir: SharedPath, overwrite: bool = False) -> None:
        """Write the classifier and the vocabulary to ``model_dir``."""
        classifier = self.model.classifier
        writer = PipelineModel([] if classifier is None else [classifier]).write()
        (writer.overwrite() if overwrite else writer).save(
            str(model_dir / "classifier")
        )
        (model_dir / "hero_ids.json").write_text(json.dumps(self.heroes.ids))
        (model_dir / "_SUCCESS").write_text()

    def score(self, df: DataFrame, team_col: str, opponent_col: str) -> DataFrame:
        """Add the ``win_probability`` of the hero array ``team_col`` against ``opponent_col``."""
        scored_df = self.model.score(
            with_matchup_features(df, self.heroes, team_col, opponent_col)
        )
        return scored_df.drop("prediction")

    def score_drafts(self, drafts: DataFrame) -> DataFrame:
        """Replace the hero arrays ``radiant`` and ``dire`` with ``radiant_win_probability``."""
        scored_df = self.score(drafts, "radiant", "dire").drop("radiant", "dire")
        return scored_df.withColumnRenamed("win_probability", "radiant_win_probability")


def get_pending_drafts(summaries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the latest draft and ``start_time`` of each match that has no archived outcome."""
    completed_ids = matches.dropna(subset="radiant_win").select("match_id").distinct()
    return latest_drafts(summaries, "start_time").join(
        completed_ids, "match_id", "left_anti"
    )


def suggest_picks(model: MatchupModel, summaries: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` available heroes by win probability for each side that has a pick left.

    Every unpicked hero in the catalogue is scored in the same task as its draft.
    """
    drafts = latest_matches(
        summaries, col("players.hero_id").alias("taken"), *side_heroes()
    )
    incomplete_teams = (
        drafts.select("*", explode_sides("team"))
        .filter(array_contains("team", NO_HERO))
        .withColumn("candidates", array_except(model.heroes.as_array(), "taken"))
    )
    candidate_lineups = incomplete_teams.select(
        "match_id",
        "is_radiant",
        "team",
        when(col("is_radiant"), col("dire"))
        .otherwise(col("radiant"))
        .alias("opponents"),
        array_size("candidates").alias("n_candidates"),
        explode("candidates").alias("hero_id"),
    ).withColumn("team", array_append("team", col("hero_id")))
    top_picks = top_k(
        model.score(candidate_lineups, "team", "opponents").drop("team", "opponents"),
        ["match_id", "is_radiant"],
        [desc("win_probability"), "hero_id"],
        n,
    )
    return top_picks.select(
        "match_id", "is_radiant", "place", "n_candidates", "hero_id", "win_probability"
    )
