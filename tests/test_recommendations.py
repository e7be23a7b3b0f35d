"""Tests that recommendations are scored without materializing every account-hero pair."""

import random

from lanewise.operators import recommendations
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.records import make_catalogue, make_df, match, player


def test_broadcast_scoring_avoids_account_aggregation_and_matches_join_fallback(
    spark, monkeypatch, capsys
):
    rng = random.Random(2)
    picks = [(rng.randrange(1, 13), rng.randrange(40)) for _ in range(150)]
    # Account 51 has eight candidates with tied scores, and account 52 has no candidates.
    picks += [(hero, 50) for hero in range(13, 22)] + [(13, 51), (22, 52)]
    rows = [match(match_id, [player(0, *pick)]) for match_id, pick in enumerate(picks)]
    tables = make_df(spark, "match_archive", rows), make_df(
        spark, "heroes", make_catalogue(*range(1, 24))
    )

    result = recommendations.recommend_heroes(*tables)

    result.explain()
    assert "Aggregate(keys=[account_id" not in capsys.readouterr().out
    actual = collect_rows(result)
    assert sorted(row["hero_id"] for row in actual if row["account_id"] > 49) == [
        14,
        15,
        16,
        17,
        18,
    ]
    monkeypatch.setattr(recommendations, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(actual, collect_rows(recommendations.recommend_heroes(*tables)))
