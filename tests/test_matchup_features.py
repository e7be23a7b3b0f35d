"""Test that hero lists are encoded directly as sparse vectors."""

from lanewise.models.examples import with_matchup_features
from lanewise.operators.vocabulary import Vocabulary


def test_builds_count_vectors_without_padding_to_vocabulary_size(spark, capsys):
    hero_lists = [([7, 2, 7, None, 0, 99], [-2, 7]), ([], [2])]
    drafts_df = spark.createDataFrame(hero_lists, "own array<long>, other array<long>")

    result = with_matchup_features(drafts_df, Vocabulary((-2, 2, 7)), "own", "other")

    result.explain()
    assert "array_repeat" not in capsys.readouterr().out
    assert result.columns == ["own", "other", "features"]
    vectors = [row.features.toArray().tolist() for row in result.collect()]
    assert vectors == [[0, 1, 2, 1, 0, 1], [0, 0, 0, 0, 1, 0]]
