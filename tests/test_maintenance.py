"""Test that maintained tables end up identical regardless of reruns, restarts and batching."""

import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from lanewise.operators import daily_totals
from lanewise.operators.daily_totals import DailyHeroTotals
from lanewise.operators.match_table import open_upsert_table
from lanewise.plans import maintenance, quality
from lanewise.schemas import TABLES
from lanewise.sources import keyed_table
from lanewise.sources.paths import SharedPath
from lanewise.sources.sinks import replace_partitions
from tests.support.compare import assert_same_rows, collect_rows, reference_sql_rows
from tests.support.decoding import decode_responses, read_feed_deliveries, select_fields
from tests.support.files import unreadable
from tests.support.learning import read_latest_versions
from tests.support.records import (
    MONDAY,
    at,
    make_match,
    make_feed_page,
    make_df,
    append_table_file,
    match,
    read_stored_rows,
    write_tables,
)

SECONDS_PER_DAY = 86400
ARCHIVE_COLUMNS = TABLES["match_archive"].names


def write_one_row_and_stop(rows, table, *columns):
    """Simulate an interrupted write that leaves a partition missing most of its rows."""
    replace_partitions(rows.limit(1), table, *columns)
    raise InterruptedError


def expected_upserted_rows(data_dir):
    table = {
        row["match_id"]: row | {"action": "kept"}
        for row in read_latest_versions(data_dir)
    }
    archived_ids = set(table)
    for row in read_feed_deliveries(data_dir):
        match_id = row["match_id"]
        if row["fetched_at"] >= table.get(match_id, row)["fetched_at"]:
            table[match_id] = row | {
                "action": "updated" if match_id in archived_ids else "inserted"
            }
    return [row | {"n_players": len(row["players"] or [])} for row in table.values()]


def test_upsert_keeps_full_row_of_latest_version(spark, data_dir, tmp_path):
    expected = expected_upserted_rows(data_dir)

    maintenance.upsert_fetched_matches(spark, data_dir, tmp_path)
    result = maintenance.upsert_fetched_matches(spark, data_dir, tmp_path)

    assert {row["action"] for row in expected} == {"inserted", "updated", "kept"}
    assert_same_rows(
        collect_rows(result), [select_fields(row, result.columns) for row in expected]
    )
    table_df = open_upsert_table(SharedPath(spark, tmp_path / "match_table")).read()
    stored_rows = collect_rows(table_df.select(ARCHIVE_COLUMNS))
    assert_same_rows(
        stored_rows, [select_fields(row, ARCHIVE_COLUMNS) for row in expected]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_pages")
    assert_same_rows(
        collect_rows(rejected_df), decode_responses(data_dir, "sequence")[1]
    )


def test_upsert_handles_out_of_order_batches_and_interrupted_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    archive = read_stored_rows(awkward_dir, "match_archive")
    pages = read_stored_rows(awkward_dir, "sequence_responses")
    first_dir = write_tables(
        tmp_path / "first", match_archive=archive, sequence_responses=pages[1::2]
    )
    second_dir = write_tables(
        tmp_path / "second", match_archive=[], sequence_responses=pages[::2]
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "replace_partitions", write_one_row_and_stop)
        maintenance.upsert_fetched_matches(spark, first_dir, tmp_path / "out")
    maintenance.upsert_fetched_matches(spark, second_dir, tmp_path / "out")
    result = maintenance.upsert_fetched_matches(spark, first_dir, tmp_path / "out")

    assert_same_rows(
        collect_rows(result),
        [
            select_fields(row, result.columns)
            for row in expected_upserted_rows(awkward_dir)
        ],
    )


def test_upsert_rejects_page_with_invalid_match_id(spark, tmp_path):
    pages = [make_feed_page(1, match(2), match(1e30)), make_feed_page(2, match(3))]
    write_tables(tmp_path, match_archive=[match(1)], sequence_responses=pages)

    maintenance.upsert_fetched_matches(spark, tmp_path, tmp_path)
    result = maintenance.upsert_fetched_matches(spark, tmp_path, tmp_path)

    assert sorted(row[:2] for row in result.collect()) == [(1, "kept"), (3, "inserted")]
    rejected = collect_rows(spark.read.parquet(f"{tmp_path}/rejected_pages"))
    assert rejected == [pages[0] | {"reason": "unusable_match_id"}]


def test_merge_fails_on_null_key_and_leaves_table_readable(spark, tmp_path):
    df = spark.createDataFrame([(1,), (None,)], "id long")
    table = keyed_table.KeyedTable(SharedPath(spark, tmp_path), df.schema, "id", 10)
    table.create(df.dropna())

    with pytest.raises(SparkRuntimeException, match="id must not be null"):
        table.merge("bad", df, lambda versions: versions.distinct())

    assert table.read().collect() == [(1,)]


def test_upsert_reads_only_affected_partition_using_original_block_width(
    spark, tmp_path
):
    archive = [match(match_id) for match_id in range(50)]
    write_tables(tmp_path, match_archive=archive, sequence_responses=[])
    maintenance.upsert_fetched_matches(spark, tmp_path, tmp_path, block_width=10)
    write_tables(
        tmp_path, sequence_responses=[make_feed_page(1, match(42, duration=7))]
    )

    with unreadable(tmp_path.glob("match_table/data/block=[0-3]/*/*.parquet")):
        result = maintenance.upsert_fetched_matches(spark, tmp_path, tmp_path)

    assert result.count() == 50
    assert result.filter("action = 'updated'").select(
        "match_id", "duration"
    ).collect() == [(42, 7)]


def test_daily_totals_handle_arbitrary_batches_and_interrupted_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows = read_stored_rows(awkward_dir, "match_archive")
    random.Random(2).shuffle(rows)
    batches = {
        name: make_df(spark, "match_archive", rows[n::3])
        for n, name in enumerate("abc")
    }
    totals = DailyHeroTotals(SharedPath(spark, tmp_path))

    totals.apply("a", batches["a"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_totals, "replace_partitions", write_one_row_and_stop)
        totals.apply("b", batches["b"])
    for name, batch_df in [*batches.items(), ("b_under_another_name", batches["b"])]:
        totals.apply(name, batch_df)

    expected = reference_sql_rows(awkward_dir, "incremental_daily_hero_totals")
    assert_same_rows(collect_rows(totals.read()), expected)


def test_correction_moves_match_without_rewriting_other_partitions(spark, tmp_path):
    totals = DailyHeroTotals(SharedPath(spark, tmp_path))
    initial = [
        make_match(1, [7], []),
        make_match(2, [8], [], start=MONDAY + SECONDS_PER_DAY),
    ]
    correction = [
        make_match(1, [9], [], radiant_win=False, start=MONDAY + 2 * SECONDS_PER_DAY)
    ]
    unaffected_partition = tmp_path / "totals" / "start_date=2024-02-06"

    totals.apply("first", make_df(spark, "match_archive", initial))
    files_before = sorted(unaffected_partition.iterdir())
    totals.apply("second", make_df(spark, "match_archive", correction + initial))

    assert sorted(unaffected_partition.iterdir()) == files_before
    assert sorted(totals.read().collect()) == [
        (date(2024, 2, 6), 8, 1, 1, 1),
        (date(2024, 2, 7), 9, 1, 1, 0),
    ]


def test_incremental_run_loads_only_weeks_with_new_rows(spark, tmp_path):
    next_week = MONDAY + 7 * SECONDS_PER_DAY
    append_table_file(
        tmp_path,
        "match_archive",
        [make_match(1, [7], []), make_match(2, [7], [], start=next_week)],
    )
    maintenance.incremental_daily_hero_totals(spark, tmp_path, tmp_path)
    append_table_file(
        tmp_path, "match_archive", [make_match(3, [7], [], start=next_week)]
    )

    totals_df = maintenance.incremental_daily_hero_totals(spark, tmp_path, tmp_path)

    assert [row.picks for row in sorted(totals_df.collect())] == [1, 2]
    loaded_weeks = sorted(
        path.name[:10] for path in (tmp_path / "daily_hero_totals/changes").iterdir()
    )
    assert loaded_weeks == ["2024-02-05", "2024-02-12", "2024-02-12"]


def test_compaction_partitions_full_rows_by_date_and_overwrites_output(
    spark, awkward_dir, tmp_path
):
    stale_dir = write_tables(
        tmp_path / "stale", match_archive=[make_match(1, [1], [2], start=0)]
    )
    latest = read_latest_versions(awkward_dir)

    maintenance.compact_match_archive(spark, stale_dir, tmp_path)
    maintenance.compact_match_archive(spark, awkward_dir, tmp_path)

    table_path = tmp_path / "compacted_matches"
    assert_same_rows(
        collect_rows(spark.read.parquet(str(table_path)).select(ARCHIVE_COLUMNS)),
        latest,
    )
    expected_partitions = {
        f"start_date={at(row['start_time']).date()}" for row in latest
    }
    assert {path.name for path in table_path.glob("*/")} == expected_partitions


def test_validation_splits_full_rows_into_valid_and_quarantine_tables(
    spark, data_dir, tmp_path
):
    invalid_ids = {
        row["match_id"]
        for row in reference_sql_rows(data_dir, "validate_match_archive")
    }
    latest = read_latest_versions(data_dir)

    quality.validate_match_archive(spark, data_dir, tmp_path)

    valid_df = spark.read.parquet(f"{tmp_path}/sound_matches")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_matches").drop("rules")
    assert_same_rows(
        collect_rows(valid_df),
        [row for row in latest if row["match_id"] not in invalid_ids],
    )
    assert_same_rows(
        collect_rows(quarantined_df),
        [row for row in latest if row["match_id"] in invalid_ids],
    )
