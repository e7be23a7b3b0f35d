"""Tests that role jobs produce converged k-means centres and counts consistent with them."""

import csv
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from lanewise.functions.players import EXTRA_ROLE_STATS, ROLE_STATS
from lanewise.models.clustering import Points
from lanewise.models.roles import ROLES, TYPICAL_CENTRES, refine_centres
from lanewise.plans import roles
from tests.support.compare import assert_same_rows, read_report_rows, collect_rows
from tests.support.learning import (
    assert_converged,
    read_latest_versions,
    kmeans_step,
    nearest_centres,
)
from tests.support.records import (
    make_catalogue,
    match,
    player,
    read_stored_rows,
    write_tables,
)


def get_players_with_stats(matches, stats=ROLE_STATS):
    """Return players with no nulls in ``stats``, each merged with its match's fields."""
    players = [row | p for row in matches for p in row["players"] or [] if p]
    return [p for p in players if all(p[stat] is not None for stat in stats)]


def to_feature_matrix(rows, stats=ROLE_STATS, prefix=""):
    return np.array([[row[prefix + stat] for stat in stats] for row in rows], float)


def extract_centres(rows, stats=ROLE_STATS):
    centres = to_feature_matrix(rows, stats, "centre_")
    assert list(centres[:, 3]) == sorted(
        centres[:, 3]
    ), "centres go by rising gold per minute"
    return centres


def has_won(each):
    return each["player_slot"] is not None and each["radiant_win"] == (
        each["player_slot"] < 128
    )


def expected_hero_cluster_shares(data_dir, players, centres, stats=ROLE_STATS):
    hero_names = {
        hero["id"]: hero["localized_name"]
        for hero in read_stored_rows(data_dir, "heroes")
    }
    hero_ids = [p["hero_id"] for p in players]
    assignments = nearest_centres(to_feature_matrix(players, stats), centres)[
        0
    ].tolist()
    totals = Counter(hero_ids)
    return sorted(
        (
            hero_id,
            cluster_id,
            hero_names[hero_id],
            totals[hero_id],
            n,
            int(100 * n / totals[hero_id] + 0.5),
        )
        + tuple(centres[cluster_id])
        for (hero_id, cluster_id), n in Counter(
            zip(hero_ids, assignments, strict=True)
        ).items()
        if hero_id in hero_names
    )


def assert_cluster_summary_matches(rows, points, stats=ROLE_STATS):
    centres = extract_centres(rows, stats)
    assignments, squared_errors = nearest_centres(points, centres)
    assert_converged(points, centres)
    for cluster_id, row in enumerate(rows):
        assert (row["all_points"], row["n_points"]) == (
            len(points),
            (assignments == cluster_id).sum(),
        )
        assert row["squared_error"] == pytest.approx(
            squared_errors[assignments == cluster_id].sum()
        )


@pytest.mark.parametrize(
    ("job", "stats", "counts"),
    [
        (roles.hero_roles_report, ROLE_STATS, bool),
        (roles.winner_hero_roles, ROLE_STATS, has_won),
        (roles.hero_roles_nine_stats, ROLE_STATS + EXTRA_ROLE_STATS, bool),
    ],
    ids=["everyone", "winners", "nine_stats"],
)
def test_role_report(spark, data_dir, tmp_path, job, stats, counts):
    players = list(
        filter(
            counts,
            get_players_with_stats(read_stored_rows(data_dir, "match_archive"), stats),
        )
    )

    result = job(spark, data_dir, tmp_path).collect()

    reported = read_report_rows(tmp_path, "role_centres")
    assert tuple(row["predicted_role"] for row in reported) == ROLES
    assert_cluster_summary_matches(reported, to_feature_matrix(players, stats), stats)
    expected = expected_hero_cluster_shares(
        data_dir, players, extract_centres(reported, stats), stats
    )
    assert sorted((row[0], ROLES.index(row[1]), *row[2:]) for row in result) == expected

    (csv_path,) = (tmp_path / "hero_roles").glob("*.csv")
    header, *lines = csv.reader(csv_path.read_text(encoding="utf-8").splitlines())
    assert header == ["localized_name", "predicted_role", "percentage"]
    csv_rows = [(name, role, int(percentage)) for name, role, percentage in lines]
    assert csv_rows == sorted(tuple(row[column] for column in header) for row in result)


def test_role_centres_use_single_kmeans_fit_on_all_points(
    spark, sample_dir, monkeypatch
):
    fit_calls, original_fit = [], KMeans._fit

    def spy_fit(kmeans, df):
        param_names = ("k", "initMode", "seed", "maxIter", "tol")
        fit_calls.append(
            (
                *map(kmeans.getOrDefault, param_names),
                df.groupBy().sum("count").first()[0],
            )
        )
        return original_fit(kmeans, df)

    monkeypatch.setattr(KMeans, "_fit", spy_fit)
    roles.role_centres(spark, sample_dir)

    n_points = len(
        get_players_with_stats(read_stored_rows(sample_dir, "match_archive"))
    )
    assert fit_calls == [(3, "random", 1, 100, 1e-4, n_points)]


def test_report_recovers_known_roles_and_requires_explicit_overwrite(spark, tmp_path):
    players = [player(0, 1, gold_per_min=200)] + [player(1, 1, gold_per_min=600)] * 7
    players += [player(2, 2, gold_per_min=400)] * 90
    data_dir = write_tables(
        tmp_path, match_archive=[match(1, players)], heroes=make_catalogue(1, 2)
    )

    roles.hero_roles_report(spark, data_dir, tmp_path / "out")
    with pytest.raises(FileExistsError):
        roles.hero_roles_report(spark, data_dir, tmp_path / "out")
    result = roles.hero_roles_report(spark, data_dir, tmp_path / "out", overwrite=True)

    shares = sorted(result.select("hero_id", "predicted_role", "percentage").collect())
    assert shares == [(1, "carry", 88), (1, "support", 13), (2, "ganker", 100)]


def test_one_cluster_per_hero(spark, data_dir, tmp_path):
    players = get_players_with_stats(read_stored_rows(data_dir, "match_archive"))

    result = roles.hero_count_clusters(spark, data_dir, tmp_path)

    reported = read_report_rows(tmp_path, "cluster_centres")
    assert len(reported) == len(read_stored_rows(data_dir, "heroes"))
    assert_cluster_summary_matches(reported, to_feature_matrix(players))
    assert sorted(result.collect()) == expected_hero_cluster_shares(
        data_dir, players, extract_centres(reported)
    )


def test_players_are_assigned_to_nearest_centre(spark, data_dir):
    players = get_players_with_stats(read_stored_rows(data_dir, "match_archive"))
    points = to_feature_matrix(players)

    summary = collect_rows(roles.role_centres(spark, data_dir))
    assignments = collect_rows(roles.player_role_assignments(spark, data_dir))

    assert_cluster_summary_matches(summary, points)
    expected = [
        {key: p[key] for key in ("match_id", "player_slot", "hero_id")}
        | {stat: float(p[stat]) for stat in ROLE_STATS}
        | {"predicted_role": ROLES[cluster_id], "distance": float(squared_error) ** 0.5}
        for p, cluster_id, squared_error in zip(
            players, *nearest_centres(points, extract_centres(summary)), strict=True
        )
    ]
    assert_same_rows(assignments, expected)


def test_role_count_selection_evaluates_k_from_two_to_eight(spark, data_dir, tmp_path):
    points = to_feature_matrix(
        get_players_with_stats(read_stored_rows(data_dir, "match_archive"))
    )

    rows = collect_rows(
        roles.role_count_selection(spark, data_dir, tmp_path).orderBy("k", "group_no")
    )

    reported = read_report_rows(tmp_path, "error_by_role_count")
    assert [summary["k"] for summary in reported] == [2, 3, 4, 5, 6, 7, 8]
    for summary in reported:
        centres = [row for row in rows if row["k"] == summary["k"]]
        assert [row["group_no"] for row in centres] == list(range(summary["k"]))
        assert summary["squared_error"] == pytest.approx(
            sum(row["squared_error"] for row in centres)
        )
        assert_cluster_summary_matches(centres, points)


def test_team_role_mixes_count_roles_per_side(spark, data_dir, tmp_path):
    players = get_players_with_stats(read_latest_versions(data_dir))

    result = roles.team_role_mixes(spark, data_dir, tmp_path).collect()

    reported = read_report_rows(tmp_path, "role_centres")
    assert_cluster_summary_matches(reported, to_feature_matrix(players))
    team_role_counts = {}
    assignments, _ = nearest_centres(
        to_feature_matrix(players), extract_centres(reported)
    )
    for player_row, cluster_id in zip(players, assignments, strict=True):
        if player_row["player_slot"] is not None:
            won = None if player_row["radiant_win"] is None else has_won(player_row)
            team_key = (player_row["match_id"], player_row["player_slot"] < 128, won)
            team_role_counts.setdefault(team_key, [0, 0, 0])[cluster_id] += 1
    assert sorted(result) == sorted(
        (*team_key, sum(counts), *counts)
        for team_key, counts in team_role_counts.items()
    )
    records = spark.read.parquet(f"{tmp_path}/mix_records").collect()
    assert {row[:3]: row.teams for row in records} == Counter(
        map(tuple, team_role_counts.values())
    )


def test_refinement_matches_reference_kmeans(spark, data_dir):
    points = to_feature_matrix(
        get_players_with_stats(read_stored_rows(data_dir, "match_archive"))
    )
    centres = np.array(list(TYPICAL_CENTRES.values()), float)
    while not np.array_equal(centres, kmeans_step(points, centres)):
        centres = kmeans_step(points, centres)

    rows = collect_rows(roles.refine_role_centres(spark, data_dir))

    assignments, _ = nearest_centres(points, centres)
    assert [(row["predicted_role"], row["n_points"]) for row in rows] == [
        (role, (assignments == cluster_id).sum())
        for cluster_id, role in enumerate(ROLES)
    ]
    assert to_feature_matrix(rows, prefix="centre_") == pytest.approx(
        centres, rel=1e-12
    )


def make_collinear_stats_df(spark, gold_rates):
    return spark.createDataFrame(
        [(0, 0, 0, gold, 0, 0) for gold in gold_rates], list(ROLE_STATS)
    )


def test_refinement_assigns_ties_to_first_centre_and_preserves_empty_clusters(spark):
    initial_centres = {"high": (0, 0, 0, 30, 0, 0), "low": (0, 0, 0, 10, 0, 0)}

    refined_df = refine_centres(
        make_collinear_stats_df(spark, [20, 20]), initial_centres
    )

    actual = refined_df.select(
        "predicted_role", "n_points", "centre_gold_per_min"
    ).collect()
    assert actual == [("high", 2, 20.0), ("low", 0, 10.0)]


@pytest.mark.parametrize(
    ("k", "gold_rates"), [(0, []), (1, [12.5]), (2, [10, 20]), (5, [10, 20])]
)
def test_at_most_one_centre_per_distinct_point(spark, k, gold_rates):
    clusters = Points.of(
        make_collinear_stats_df(spark, [10, 10, 10, 20]), ROLE_STATS
    ).cluster(k)

    assert [
        row.centre_gold_per_min for row in clusters.summary().collect()
    ] == gold_rates


def test_outlier_does_not_cause_premature_convergence(spark):
    stats_df = make_collinear_stats_df(
        spark, [value * value for value in range(200)] + [10**12]
    )

    clusters = Points.of(stats_df, ROLE_STATS).cluster(6)

    assert_converged(np.array(stats_df.collect(), float), np.array(clusters.centres))
