"""Tests that timeline slicing applies only to skewed accounts and does not change the results."""

import pytest

from lanewise.operators import previews
from lanewise.operators.ordering import running_sums
from lanewise.plans.players import pre_match_team_records
from tests.support.compare import assert_same_rows, collect_rows, reference_sql_rows
from tests.support.records import MONDAY, match, player, write_tables


def test_only_skewed_accounts_are_sliced(spark, tmp_path, monkeypatch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    slices = set()

    def spy_running_sums(sliced_df, *args, **kwargs):
        slices.update(sliced_df["account_id", "slice"].collect())
        return running_sums(sliced_df, *args, **kwargs)

    def make_skewed_match(n):
        players = [player(0, n % 3, account=1000), player(128, n % 4, account=n % 50)]
        return match(n, players, n % 7 < 3, start=MONDAY + n * 60, duration=n % 5 * 60)

    monkeypatch.setattr(previews, "running_sums", spy_running_sums)
    data_dir = write_tables(tmp_path, match_archive=map(make_skewed_match, range(400)))

    result = pre_match_team_records(spark, data_dir)

    assert_same_rows(
        collect_rows(result), reference_sql_rows(data_dir, "pre_match_team_records")
    )
    assert {account_id for account_id, _ in slices} == {1000}
    assert len(slices) > 1


@pytest.mark.parametrize("n_partitions", [1, 40], ids=["none_busy", "all_busy"])
def test_slicing_does_not_affect_null_and_duplicate_handling(
    spark, tmp_path, configure, n_partitions
):
    configure({"spark.sql.shuffle.partitions": n_partitions})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    players = [player(0, account=5), player(128, account=6)]
    duplicate_match = match(
        2, [*players, None, player(129, account=5), player(None, account=7)]
    )
    archive = [
        match(1, players) | {"start_time": None},
        duplicate_match,
        duplicate_match,
        match(None, players, radiant_win=False, start=MONDAY + 10, duration=None),
        match(3, players, radiant_win=None, start=MONDAY + 20),
        match(4, [player(0, None, account=5), players[1]], start=MONDAY + 30),
        match(5, None),
        match(6),
        match(7, players) | {"fetched_at": None},
    ]

    result = pre_match_team_records(
        spark, write_tables(tmp_path, match_archive=archive)
    )

    assert result.orderBy("match_id", "is_radiant").collect() == [
        (None, False, 1, 2, 0, 2),
        (None, True, 1, 2, 2, 2),
        (1, False, 1, 0, 0, 0),
        (1, True, 1, 0, 0, 0),
        (2, False, 1, 1, 0, 1),
        (2, True, 1, 1, 1, 1),
        (3, False, 1, 3, 1, 3),
        (3, True, 1, 3, 2, 3),
        (4, False, 1, 3, 1, 3),
        (4, True, 1, 3, 2, 0),
    ]
