"""Streaming jobs produce the same result regardless of batch boundaries and restarts."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from lanewise.jobs import all_jobs
from lanewise.sources.paths import SharedPath
from lanewise.streaming import (
    account_form,
    cluster_load,
    match_feed,
    outcomes,
    pick_share,
    runtime,
    scoring,
)
from tests.support.compare import assert_same_rows, collect_rows, reference_sql_rows
from tests.support.decoding import decode_responses, read_feed_deliveries, select_fields
from tests.support.files import unreadable
from tests.support.records import (
    MONDAY,
    make_catalogue,
    make_match,
    make_feed_page,
    append_table_file,
    match,
    player,
    read_stored_rows,
    write_tables,
)

SECONDS_PER_DAY = 86400


def stop_before_commit(stream, folder, handle):
    """Like ``for_each_batch``, but fail the query after a batch is written and before it commits."""

    def handle_and_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    return runtime.for_each_batch(stream, folder, handle_and_fail)


def run_and_fail_before_commit(spark, module, job, data_dir, output_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "for_each_batch", stop_before_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, data_dir, output_dir)


def run_batches_with_restart(spark, module, job, source_dir, tables, folder):
    """Stream the shuffled rows of ``tables`` in three batches, failing and replaying the second."""
    static_tables = {
        name: read_stored_rows(source_dir, name)
        for name in {"heroes", "match_archive"} - tables
    }
    data_dir = write_tables(folder / "data", **static_tables)
    output_dir = folder / "out"
    shuffled_tables = {name: read_stored_rows(source_dir, name) for name in tables}
    for rows in shuffled_tables.values():
        random.Random(1).shuffle(rows)
    for batch_index in range(3):
        for name, rows in shuffled_tables.items():
            append_table_file(data_dir, name, rows[batch_index::3])
        if batch_index == 1:
            run_and_fail_before_commit(spark, module, job, data_dir, output_dir)
        else:
            job(spark, data_dir, output_dir)
    return job(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    ("module", "name", "tables"),
    [
        (pick_share, "stream_hero_pick_share", {"match_archive"}),
        (cluster_load, "stream_hourly_cluster_load", {"match_archive"}),
        (account_form, "stream_account_form", {"match_archive"}),
        (scoring, "stream_win_scoring", {"match_summaries"}),
        (outcomes, "stream_summary_outcomes", {"match_summaries", "match_archive"}),
    ],
    ids=["pick_share", "cluster_load", "account_form", "scoring", "outcomes"],
)
def test_result_matches_reference_across_batches_and_restarts(
    spark, awkward_dir, tmp_path, module, name, tables
):
    result_df = run_batches_with_restart(
        spark, module, all_jobs()[name], awkward_dir, tables, tmp_path
    )

    assert_same_rows(collect_rows(result_df), reference_sql_rows(awkward_dir, name))


def test_feed_deduplicates_matches(spark, data_dir, tmp_path):
    deliveries = read_feed_deliveries(data_dir)
    delivery_counts = Counter(row["match_id"] for row in deliveries)
    latest_records = [
        row
        | {"n_players": len(row["players"]), "n_deliveries": delivery_counts[match_id]}
        for match_id, row in {row["match_id"]: row for row in deliveries}.items()
    ]
    job = match_feed.stream_ingest_sequence_pages

    result_df = run_batches_with_restart(
        spark, match_feed, job, data_dir, {"sequence_responses"}, tmp_path
    )

    assert_same_rows(
        collect_rows(result_df),
        [select_fields(row, result_df.columns) for row in latest_records],
    )
    feed_df = match_feed.read_feed_matches(
        SharedPath(spark, tmp_path / "out/match_feed")
    )
    assert_same_rows(
        collect_rows(feed_df.select(*deliveries[0])),
        [select_fields(row, deliveries[0]) for row in latest_records],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/match_feed/rejected_pages").drop(
        "batch"
    )
    assert_same_rows(
        collect_rows(rejected_df), decode_responses(data_dir, "sequence")[1]
    )


def test_feed_rejects_page_with_invalid_match_id(spark, tmp_path):
    pages = [make_feed_page(1, match(2), match(1e30)), make_feed_page(2, match(3))]
    append_table_file(tmp_path, "sequence_responses", pages)
    match_feed.stream_ingest_sequence_pages(spark, tmp_path, tmp_path)
    append_table_file(tmp_path, "sequence_responses", [make_feed_page(3, match(4))])

    result_df = match_feed.stream_ingest_sequence_pages(spark, tmp_path, tmp_path)

    assert sorted(row.match_id for row in result_df.collect()) == [3, 4]
    rejected_df = spark.read.parquet(f"{tmp_path}/match_feed/rejected_pages")
    assert rejected_df.select("response_id", "reason").collect() == [
        (1, "unusable_match_id")
    ]


def test_feed_defers_compaction_of_small_batches(spark, tmp_path, monkeypatch):
    job = match_feed.stream_ingest_sequence_pages
    rng = random.Random(4)
    padding_fields = ("duration", "cluster", "flags", "leagueid", "dire_score")
    history = [
        match(n, **{name: rng.getrandbits(50) for name in padding_fields})
        for n in range(6000)
    ]
    append_table_file(
        tmp_path,
        "sequence_responses",
        [make_feed_page(n, *history[n::60]) for n in range(60)],
    )
    job(spark, tmp_path, tmp_path)
    append_table_file(
        tmp_path, "sequence_responses", [make_feed_page(60, match(7), match(9000))]
    )

    with unreadable(tmp_path.glob("match_feed/**/part-*.parquet")):
        run_and_fail_before_commit(spark, match_feed, job, tmp_path, tmp_path)
        uncompacted_df = job(spark, tmp_path, tmp_path)
    deliveries_before = Counter(row.n_deliveries for row in uncompacted_df.collect())
    monkeypatch.setattr(match_feed, "MAX_WAITING_BATCHES", 2)
    append_table_file(tmp_path, "sequence_responses", [make_feed_page(61, match(7))])
    compacted_df = job(spark, tmp_path, tmp_path)

    assert deliveries_before == {1: 6000, 2: 1}
    assert Counter(row.n_deliveries for row in compacted_df.collect()) == {
        1: 6000,
        3: 1,
    }
    assert not any("/versions/" in file for file in compacted_df.inputFiles())


@pytest.mark.parametrize(
    "name",
    ["stream_hourly_cluster_load", "stream_win_scoring", "stream_summary_outcomes"],
)
def test_batch_does_not_read_or_rewrite_unaffected_date_partitions(
    spark, tmp_path, name
):
    def make_daily_matches(base_id, *days):
        return [
            make_match(base_id + day, [1], [2], start=MONDAY + day * SECONDS_PER_DAY)
            for day in days
        ]

    data_dir = write_tables(tmp_path / "data", heroes=make_catalogue(3))
    output_dir = tmp_path / "out"
    tables = ("match_archive", "match_summaries")
    for table in tables:
        append_table_file(data_dir, table, make_daily_matches(0, *range(20)))
    all_jobs()[name](spark, data_dir, output_dir)
    for table in tables:
        append_table_file(
            data_dir, table, make_daily_matches(0, 0) + make_daily_matches(100, 0, 19)
        )

    with unreadable(output_dir.glob("*/*/*=2024-02-1?/**/part-*.parquet")):
        result_df = all_jobs()[name](spark, data_dir, output_dir)

    assert_same_rows(collect_rows(result_df), reference_sql_rows(data_dir, name))


def test_published_totals_stay_readable_while_later_batches_run(spark, tmp_path):
    job = pick_share.stream_hero_pick_share
    write_tables(tmp_path, heroes=make_catalogue(1))
    append_table_file(tmp_path, "match_archive", [make_match(1, [1], [])])
    run_and_fail_before_commit(spark, pick_share, job, tmp_path, tmp_path)
    append_table_file(tmp_path, "match_archive", [make_match(2, [], [1])])

    with unreadable(tmp_path.glob("pick_share/totals/*/part-*.parquet")):
        assert job(spark, tmp_path, tmp_path).collect() == [(1, "Entry 1", 2, 1, 100)]


def test_batch_publishes_only_affected_accounts(spark, tmp_path):
    def make_account_match(match_id, account_id, **fields):
        return match(match_id, [player(0, account=account_id)], **fields)

    append_table_file(
        tmp_path,
        "match_archive",
        [make_account_match(1, 5), make_account_match(2, 5), make_account_match(3, 6)],
    )
    account_form.stream_account_form(spark, tmp_path, tmp_path)
    append_table_file(
        tmp_path,
        "match_archive",
        [make_account_match(1, 5, radiant_win=False, fetched=MONDAY + 86400)],
    )
    with unreadable(tmp_path.glob("account_form/changes/*/part-*.parquet")):
        account_form.stream_account_form(spark, tmp_path, tmp_path)

    changes_df = spark.read.parquet(f"{tmp_path}/account_form/changes")
    published_rows = sorted(changes_df.select("batch", "account_id", "form").collect())
    assert published_rows == [(0, 5, "WW"), (0, 6, "W"), (1, 5, "LW")]


def test_rows_more_than_one_day_late_are_quarantined(spark, tmp_path):
    rows = [match(1, fetched=MONDAY + 86400), match(2, fetched=MONDAY + 86400.001)]
    append_table_file(tmp_path, "match_archive", rows)

    hourly_load_df = cluster_load.stream_hourly_cluster_load(spark, tmp_path, tmp_path)

    assert hourly_load_df.collect() == [(0, MONDAY, 1, 0)]
    late_df = spark.read.parquet(f"{tmp_path}/cluster_load/too_late")
    assert [row.match_id for row in late_df.collect()] == [2]


def test_scoring_reuses_saved_model_after_restart(spark, tmp_path):
    write_tables(tmp_path, heroes=make_catalogue(1, 2))
    append_table_file(tmp_path, "match_archive", [make_match(1, [1], [2])])
    append_table_file(tmp_path, "match_summaries", [make_match(8, [1], [2])])
    scoring.stream_win_scoring(spark, tmp_path, tmp_path)
    append_table_file(tmp_path, "match_archive", [make_match(2, [2], [1])] * 5)
    append_table_file(tmp_path, "match_summaries", [make_match(9, [2], [1])])

    scores = (
        scoring.stream_win_scoring(spark, tmp_path, tmp_path)
        .orderBy("match_id")
        .collect()
    )

    assert [row.radiant_win_probability for row in scores] == pytest.approx([0.8, 0.2])
