"""Test that k-means over packed blocks, used for large inputs, matches MLlib's results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans

from lanewise.analyses import build_hero_cluster_report
from lanewise.functions.players import ROLE_STATS
from lanewise.models import centres, clustering
from lanewise.models.blocks import repartition_into_blocks
from lanewise.models.clustering import Clusters, Points
from lanewise.sources.sinks import JobOutput
from tests.support.records import make_catalogue, make_df


def assert_packed_like_mllib(spark, monkeypatch, k_values):
    stats = [
        f"pmod(xxhash64(id % 2500, '{stat}'), 9000) AS {stat}" for stat in ROLE_STATS
    ]
    points = Points.of(spark.range(3000).selectExpr(*stats), ROLE_STATS)
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 12)
    expected = [points.cluster(k).summary().collect() for k in k_values]
    monkeypatch.setattr(clustering, "MAX_MLLIB_POINTS", 100)
    monkeypatch.setattr("lanewise.models.centres._BLOCK_ROWS", 8)
    monkeypatch.setattr(
        KMeans, "_fit", lambda *_: pytest.fail("MLlib was given all points")
    )

    actual = points.cluster_each(k_values)

    for clusters, summary in zip(actual, expected, strict=True):
        assert np.array(clusters.summary().collect()) == pytest.approx(
            np.array(summary), rel=1e-9
        )


def test_fitting_multiple_k_values_together_matches_mllib(spark, monkeypatch):
    assert_packed_like_mllib(spark, monkeypatch, [1, 2, 8])


def test_pruning_distant_centres_matches_mllib_with_one_centre_per_hero(
    spark, monkeypatch
):
    assert_packed_like_mllib(spark, monkeypatch, [110])


def test_blocks_group_nearby_points_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(centres, "_BLOCK_ROWS", 500)
    points_df = spark.range(0, 8000, 1, 8).selectExpr(
        "id % 1000 * 8 + id div 1000 AS x", "1 AS n"
    )

    with repartition_into_blocks(
        points_df, 8000, centres._partition_points, centres._pack_blocks
    ) as packed:
        blocks = [offsets[0] + origin[0] for offsets, _, origin, *_ in packed.collect()]

    assert sorted(np.concatenate(blocks)) == list(range(8000))
    assert max(map(np.ptp, blocks)) < 500


@pytest.mark.parametrize("unit", [1, 0.25, 10**7])
def test_equidistant_point_is_assigned_to_first_centre_only(unit):
    batch = pa.record_batch({"x": unit * np.array([10, 11, 12, 15]), "n": [1, 5, 1, 2]})
    (block,) = centres._pack_blocks(
        chunk for _, chunk in centres._partition_points([batch], 8)
    )

    totals = centres._totals([unit * np.array([[12.0], [10.0]])], block)

    assert totals.tolist() == [[97 * unit, 8], [10 * unit, 1]]


def test_hero_cluster_report_assigns_clusters_once(spark, tmp_path, monkeypatch):
    stats = ", ".join(f"id % 2 * 100 AS {stat}" for stat in ROLE_STATS)
    players = (
        f"array(struct(0 AS player_slot, id % 2 + 1 AS hero_id, {stats})) AS players"
    )
    matches_df = spark.range(7).selectExpr(
        "id AS match_id", "true AS radiant_win", players
    )
    calls, original_assign = [], Clusters.assign

    def spy_assign(self, df):
        calls.append(df)
        return original_assign(self, df)

    monkeypatch.setattr(Clusters, "assign", spy_assign)
    heroes_df = make_df(spark, "heroes", make_catalogue(1, 2))
    report_df = build_hero_cluster_report(
        matches_df, heroes_df, JobOutput(spark, tmp_path)
    )

    actual = report_df.select("hero_id", "group_no", "group_points").collect()
    assert sorted(actual) == [(1, 0, 4), (2, 1, 3)]
    assert len(calls) == 1
