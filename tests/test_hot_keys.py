"""Test that joins on a skewed key are split across tasks when broadcast joins are disabled."""

import pytest
from pyspark.sql.functions import col, when

from lanewise.operators import components, ratings, teammates
from lanewise.sources.workspace import materialize
from tests.support.records import MONDAY, make_df, match, player

N_ROWS = 20_000


@pytest.fixture(autouse=True)
def small_partitions(configure):
    """Scale down the AQE size thresholds so skew join handling triggers on the small test data."""
    configure(
        {
            "spark.sql.shuffle.partitions": 24,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


def has_skew_join(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def track_skew_joins(monkeypatch, module):
    """Return a list recording whether each DataFrame ``module`` materializes uses a skew join."""
    skew_flags = []

    def spy_materialize(df):
        skew_flags.append(has_skew_join(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", spy_materialize)
    return skew_flags


def make_skewed_edges(spark):
    """Build an edge list in which 90% of the edges connect to a single node."""
    src = when(col("id") % 10 > 0, 0).otherwise(-col("id"))
    return spark.range(1, N_ROWS + 1, numPartitions=8).select(src, "id").toDF("a", "b")


def test_large_teammate_group_uses_skew_join(spark, monkeypatch):
    edges_df = make_skewed_edges(spark).toDF("account_a", "account_b")
    monkeypatch.setattr(teammates, "frequent_pairs", lambda *_: edges_df)

    groups_df = teammates.groups(make_df(spark, "match_archive", []))

    assert has_skew_join(groups_df)
    assert groups_df.filter("group_id = 0 AND group_size = 18001").count() == 18_001


def test_connected_components_uses_skew_join_for_hub_node(spark, monkeypatch):
    skew_flags = track_skew_joins(monkeypatch, components)

    components.connected_components(make_skewed_edges(spark))

    assert any(skew_flags)


def test_elo_ratings_uses_skew_join_for_account_in_every_match(spark, monkeypatch):
    skew_flags = track_skew_joins(monkeypatch, ratings)
    matches = [
        match(
            n,
            [player(0, account=0), player(128, account=n % 500 + 1)],
            start=MONDAY + n * 60,
        )
        for n in range(N_ROWS)
    ]

    ratings.elo_ratings(make_df(spark, "match_archive", matches))

    assert any(skew_flags)
