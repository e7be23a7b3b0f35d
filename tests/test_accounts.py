"""Test Elo ratings, sessions, teammate pairs and connected components against reference results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean

import pytest

from lanewise.functions.players import ANONYMOUS_ACCOUNT
from lanewise.operators import accounts, teammates
from lanewise.operators.components import connected_components
from lanewise.plans import players
from lanewise.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows, reference_sql_rows
from tests.support.learning import read_latest_versions, split_by_side
from tests.support.records import MONDAY, make_df, match, player


def test_elo_ratings_change_only_between_weeks(spark, data_dir):
    matches_by_week = defaultdict(list)
    for row in read_latest_versions(data_dir):
        radiant, dire = (
            set(side) - {None, ANONYMOUS_ACCOUNT}
            for side in split_by_side(row, "account_id")
        )
        dire -= radiant
        if row["radiant_win"] is not None and radiant and dire:
            week = (row["start_time"] - MONDAY) // (7 * 86400)
            matches_by_week[week].append(
                (radiant, dire) if row["radiant_win"] else (dire, radiant)
            )
    ratings = defaultdict(lambda: 1500.0)
    game_counts = Counter()
    for week in sorted(matches_by_week):
        prev_ratings = ratings.copy()
        for winners, losers in matches_by_week[week]:
            for team, opponents, result in ((winners, losers, 1), (losers, winners, 0)):
                rating_diff = mean(prev_ratings[a] for a in opponents) - mean(
                    prev_ratings[a] for a in team
                )
                game_counts.update(team)
                for account in team:
                    ratings[account] += 32 * (
                        result - 1 / (1 + 10 ** (rating_diff / 400))
                    )

    result = players.account_elo_ratings(spark, data_dir)

    expected = [
        {"account_id": a, "games": game_counts[a], "rating": ratings[a]}
        for a in game_counts
    ]
    assert_same_rows(collect_rows(result), expected)


def test_gap_of_exactly_one_hour_does_not_end_session(spark):
    starts = [0, 600 + 3600, 2 * (600 + 3600) + 1]
    matches = [
        match(start, [player(0, account=5)], start=MONDAY + start, duration=600)
        for start in starts
    ]

    sessions = accounts.sessionize(make_df(spark, "match_archive", matches))

    assert sorted(sessions.select("session_no", "n_matches").collect()) == [
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize("max_plain_side", [1, 3, 6])
def test_teammate_pairs_are_independent_of_side_size_threshold(
    spark, awkward_dir, max_plain_side
):
    matches = read_table(spark, awkward_dir, "match_archive")

    pairs = teammates.frequent_pairs(matches, max_plain_side=max_plain_side)

    assert_same_rows(
        collect_rows(pairs), reference_sql_rows(awkward_dir, "frequent_teammates")
    )


def test_pre_match_records_accumulate_across_partitions(spark, awkward_dir, configure):
    configure({"spark.sql.shuffle.partitions": 40})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})

    result = players.pre_match_team_records(spark, awkward_dir)

    assert_same_rows(
        collect_rows(result), reference_sql_rows(awkward_dir, "pre_match_team_records")
    )


def test_oversized_side_is_counted_without_pair_explosion(spark):
    large_side = [player(0, account=account) for account in range(30_000)]
    matches = [
        match(1, large_side),
        match(2, large_side, radiant_win=False),
        match(3, large_side[7:9]),
    ]

    pairs = teammates.frequent_pairs(make_df(spark, "match_archive", matches))

    assert pairs.collect() == [(7, 8, 3, 2, MONDAY)]


def test_connected_components_on_long_chains_and_large_stars(spark):
    chain = random.Random(3).sample(range(3000), 3000)
    star = [(5000, leaf) for leaf in range(5001, 7000)]
    edges = [*pairwise(chain), *star, (9000, 9001), (9001, 9000), (9000, 9000)]

    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()

    members = defaultdict(list)
    for node, component in sorted(labels):
        members[component].append(node)
    assert list(members.values()) == [
        list(range(3000)),
        list(range(5000, 7000)),
        [9000, 9001],
    ]
    assert all(component in nodes for component, nodes in members.items())
