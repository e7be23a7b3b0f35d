"""Tests that validation counts quarantined rows only when the count will be logged."""

import logging

import pytest

from lanewise.plans.quality import validate_match_archive
from tests.support.records import (
    MONDAY,
    make_catalogue,
    make_match,
    match,
    write_tables,
)

VALID_MATCH = make_match(1, range(1, 6), range(6, 11))


def validate(spark, tmp_path, archive):
    data_dir = write_tables(
        tmp_path, match_archive=archive, heroes=make_catalogue(*range(1, 11))
    )
    result = validate_match_archive(spark, data_dir, tmp_path / "out")
    return result.orderBy("match_id", "rule").collect()


def test_skips_quarantine_count_when_info_logging_is_disabled(
    spark, tmp_path, monkeypatch, caplog
):
    caplog.set_level(logging.WARNING, "lanewise")
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("a second scan")
    )

    assert validate(spark, tmp_path, [VALID_MATCH, match(2)]) == [(2, "no_players")]


@pytest.mark.parametrize("broken", [[], [match(2), match(3, radiant_win=None)]])
def test_logs_quarantined_match_count(spark, tmp_path, caplog, broken):
    caplog.set_level(logging.INFO, "lanewise")

    validate(spark, tmp_path, [VALID_MATCH, *broken])

    assert (
        f"{len(broken)} rows set aside in {tmp_path}/out/quarantined_matches"
        in caplog.messages
    )


def test_null_ids_and_duplicate_rows_are_validated_once(spark, tmp_path):
    stale_match = match(1, None, fetched=MONDAY)
    archive = [
        stale_match,
        VALID_MATCH,
        VALID_MATCH,
        match(None),
        match(None),
        match(2, [None]),
        match(2, [None]),
    ]

    assert validate(spark, tmp_path, archive) == [
        (None, "no_players"),
        (None, "null_match_field"),
        (2, "not_five_a_side"),
        (2, "null_player_field"),
    ]
