"""Test that recent form is tracked separately for accounts that share a state bucket."""

from lanewise.sources.paths import SharedPath
from lanewise.streaming import account_form, runtime
from tests.support.records import append_table_file, match, player


def test_shared_bucket_emits_only_changed_accounts(spark, tmp_path):
    def process_batch(*results):
        rows = [
            match(n, [player(0, account=account)], won) for n, account, won in results
        ]
        append_table_file(tmp_path, "match_archive", rows)
        matches_df = runtime.stream_table(spark, tmp_path, "match_archive")
        writer = account_form.writer(
            matches_df, SharedPath(spark, tmp_path / "out"), buckets=1
        )
        runtime.run_available_now_stateful(writer, spark, 2)

    large_id = 2**62 + 1
    process_batch(
        *[(n, 5, n < 20) for n in range(10, 22)], (30, 6, True), (31, large_id, False)
    )
    process_batch((1, 5, False), (30, 6, True), (large_id, large_id, True))

    changes_df = spark.read.parquet(f"{tmp_path}/out/changes").orderBy(
        "batch", "account_id"
    )
    assert changes_df.collect() == [
        (5, "WWWWWWWWLL", 8, 21, 0),
        (6, "W", 1, 30, 0),
        (large_id, "L", 0, 31, 0),
        (large_id, "LW", 1, large_id, 1),
    ]
