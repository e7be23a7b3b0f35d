"""Test that the approximate jobs stay within their stated error bounds."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, col, floor, lit, struct

from lanewise.functions.players import ANONYMOUS_ACCOUNT, ROLE_STATS
from lanewise.operators.servers import active_accounts
from lanewise.plans import heroes, servers
from tests.support.learning import catalogue_ids
from tests.support.records import MONDAY, at, read_stored_rows


def read_player_rows(data_dir):
    matches = read_stored_rows(data_dir, "match_archive")
    return [
        row | player for row in matches for player in row["players"] or [] if player
    ]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    hero_ids = catalogue_ids(data_dir)
    samples = defaultdict(list)
    for player in read_player_rows(data_dir):
        for stat in ROLE_STATS:
            if player["hero_id"] in hero_ids and player[stat] is not None:
                samples[player["hero_id"], stat].append(player[stat])

    rows = heroes.approx_hero_stat_quantiles(spark, data_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(samples[key])) for key in samples
    )
    for row in rows:
        values = np.array(samples[row.hero_id, row.stat])
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.005
            assert (values <= row[name]).mean() >= quantile - 0.005


def test_active_accounts_estimates_daily_and_trailing_week_counts(spark, data_dir):
    accounts = defaultdict(list)
    for player in read_player_rows(data_dir):
        if player["cluster"] is not None and player["account_id"] not in (
            None,
            ANONYMOUS_ACCOUNT,
        ):
            accounts[player["cluster"], at(player["start_time"]).date()].append(
                player["account_id"]
            )

    rows = servers.approx_active_accounts(spark, data_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(accounts[key])) for key in accounts
    )
    for cluster, date, _, daily, weekly in rows:
        daily_sets = [
            set(accounts[cluster, date - timedelta(days_ago)]) for days_ago in range(7)
        ]
        assert daily == pytest.approx(len(daily_sets[0]), rel=0.05, abs=3)
        assert weekly == pytest.approx(len(set.union(*daily_sets)), rel=0.05, abs=3)


def test_active_accounts_within_tolerance_at_high_cardinality(spark):
    day = col("id") % 2
    account = (floor(col("id") / 2) + day * 100_000).alias("account_id")
    matches_df = spark.range(400_000).select(
        lit(1).alias("cluster"),
        (MONDAY + day * 86400).alias("start_time"),
        array(struct(account)).alias("players"),
    )

    first_day, second_day = active_accounts(matches_df).orderBy("start_date").collect()

    assert first_day[3:] == pytest.approx((200_000, 200_000), rel=0.03)
    assert second_day[3:] == pytest.approx((200_000, 300_000), rel=0.03)
