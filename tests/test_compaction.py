"""Test that compaction shuffles full match rows once, balances tasks and writes few files."""

import re
from collections import Counter
from datetime import date

from pyspark.sql import DataFrameWriter

from lanewise.functions.times import DAY
from lanewise.operators import crawl
from lanewise.operators.versions import newest
from lanewise.plans.maintenance import compact_match_archive
from tests.support.records import MONDAY, match, player, write_tables


def run_compaction(spark, tmp_path, archive):
    data_dir = write_tables(tmp_path, match_archive=archive)
    return compact_match_archive(spark, data_dir, tmp_path / "out")


def compact_with_task_row_counts(spark, tmp_path, monkeypatch, archive):
    """Run compaction and return its result and the input row count of each deduplication task."""
    row_counts = []

    def spy_newest(df, *args, **kwargs):
        partition_ids = df.selectExpr("spark_partition_id()").collect()
        row_counts.extend(Counter(partition_ids).values())
        return newest(df, *args, **kwargs)

    monkeypatch.setattr(crawl, "newest", spy_newest)
    return run_compaction(spark, tmp_path, archive), row_counts


def test_players_are_shuffled_once(spark, tmp_path, monkeypatch, capsys):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args):
        writer._df.explain("formatted")
        write_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    run_compaction(spark, tmp_path, [match(1, [player(0)]), match(2), match(2)])

    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    full_row_shuffles = [
        columns
        for columns in shuffle_inputs
        if re.search("players|valueWithExtremum", columns)
    ]
    assert len(full_row_shuffles) == 1


def test_splits_skewed_date_without_fragmenting_small_dates(
    spark, tmp_path, monkeypatch
):
    archive = [match(n, start=MONDAY + n % 2 * (n % 40) * DAY) for n in range(4000)]
    archive += [match(n) for n in range(4000, 8000)]

    _, row_counts = compact_with_task_row_counts(spark, tmp_path, monkeypatch, archive)

    assert len(row_counts) > 1
    assert max(row_counts) < 1.2 * min(row_counts)
    assert len(list(tmp_path.glob("out/compacted_matches/*/*.parquet"))) < 21 + len(
        row_counts
    )


def test_heavily_duplicated_match_is_reduced_before_final_deduplication(
    spark, tmp_path, monkeypatch
):
    n_fetches = 2 * crawl.MAX_COLLECTED_VERSIONS
    versions = [
        match(1, fetched=MONDAY + n, positive_votes=n) for n in range(n_fetches)
    ]

    result, row_counts = compact_with_task_row_counts(
        spark, tmp_path, monkeypatch, [*versions, *versions, match(2)]
    )

    assert sum(row_counts) == 4
    assert sorted(
        result["match_id", "positive_votes", "n_rows", "n_fetches"].collect()
    ) == [
        (1, n_fetches - 1, 2 * n_fetches, n_fetches),
        (2, 0, 1, 1),
    ]


def test_match_is_written_only_to_date_partition_of_latest_version(spark, tmp_path):
    latest = match(1, None, start=MONDAY - DAY, fetched=MONDAY + 9 * DAY)
    # These out-of-range start times are synthetic.
    corrupt = [
        match(2, start=start, fetched=n) for n, start in enumerate([2**62, -(2**63)])
    ]
    outdated = [match(1, [player(0)]), match(1, start=MONDAY + DAY), *corrupt]

    result = run_compaction(spark, tmp_path, [latest, *outdated, latest, match(2)])

    rows = result[
        "match_id", "start_date", "n_players", "n_rows", "n_fetches"
    ].collect()
    assert sorted(rows) == [
        (1, date(2024, 2, 4), 0, 4, 3),
        (2, date(2024, 2, 5), 0, 3, 3),
    ]
    assert len(list(tmp_path.glob("out/compacted_matches/start_date=*"))) == 2


def test_handles_null_ids_and_timestamps(spark, tmp_path):
    archive = [
        match(None),
        match(1) | {"fetched_at": None},
        match(2) | {"start_time": None},
        match(3, start=0) | {"fetched_at": None},
        match(3),
    ]

    result = run_compaction(spark, tmp_path, archive)

    assert sorted(
        result["match_id", "start_date", "cluster", "n_rows", "n_fetches"].collect()
    ) == [
        (1, None, None, 1, 0),
        (2, None, 0, 1, 1),
        (3, date(2024, 2, 5), 0, 2, 1),
    ]
