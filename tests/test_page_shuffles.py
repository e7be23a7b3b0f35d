"""Test that the feed export shuffles each match once and stores no second copy of the pages."""

import re

import pytest

from lanewise.operators.versions import latest_full_matches
from lanewise.sources.tables import read_table
from tests.support.records import MONDAY, match, player, write_tables

REFETCHED_MATCH = match(1, [player(0)], fetched=MONDAY + 86400, match_seq_num=250)
ARCHIVE = [match(1), REFETCHED_MATCH, REFETCHED_MATCH, match(2), match(3), match(3)]


def test_deduplication_does_not_shuffle_unique_matches(spark, tmp_path, capsys):
    archive_df = read_table(
        spark, write_tables(tmp_path, match_archive=ARCHIVE), "match_archive"
    )

    latest_df = latest_full_matches(archive_df)

    latest_df.explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)
    assert sorted(latest_df["match_id", "match_seq_num"].collect()) == [
        (1, 250),
        (2, 2),
        (3, 3),
    ]
