"""Track each account's last ten results, handling late, duplicate and out-of-order matches."""

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lanewise.functions.players import explode_sides, side_accounts, side_won
from lanewise.operators.versions import newest
from lanewise.sources.paths import SharedPath
from lanewise.sources.sinks import output_folder
from lanewise.streaming.runtime import (
    run_available_now_stateful,
    for_each_batch,
    stream_table,
    write_batch,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORM_LENGTH = 10
# A Python UDF call costs far more than updating an account, so state is keyed by hash bucket.
STATE_BUCKETS = 4_096

_RESULT_COLUMNS = ["start_time", "match_id", "fetched_at", "won"]
_FORM_SCHEMA = "account_id long, form string, wins int, last_match_id long"
_FORM_COLUMNS = pd.Index(["account_id", "form", "wins", "last_match_id"])
_STATE_COLUMNS = ["account_id", *_RESULT_COLUMNS]
_ROWS_PER_CHUNK = 500_000


def stream_account_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the archive into ``account_form``: each account's last ten results, such as WWLW."""
    folder = output_folder(spark, output_dir) / "account_form"
    stream_writer = writer(stream_table(spark, data_dir, "match_archive"), folder)
    run_available_now_stateful(
        stream_writer, spark, spark.sparkContext.defaultParallelism
    )
    changes = (folder / "changes").read_parquet_or_empty(f"{_FORM_SCHEMA}, batch long")
    return newest(changes, ["account_id"], col("batch")).drop("batch")


def writer(
    matches: DataFrame, folder: SharedPath, buckets: int = STATE_BUCKETS
) -> DataStreamWriter:
    """Build a writer that emits accounts whose last ten results changed to ``folder/changes``.

    The state store holds only ten results per account, since an older one can never re-enter the
    last ten. Each result keeps its fetch time, so that only a later fetch overwrites it. A batch is
    pruned to the latest results per account before the shuffle, and touches only the state of those
    accounts' hash buckets. ``buckets`` must not change for the lifetime of ``folder``.
    """
    match_columns = [
        "start_time",
        "match_id",
        unix_micros("fetched_at").alias("fetched_at"),
    ]
    results = (
        matches.dropna(subset="radiant_win")
        .select(*match_columns, "radiant_win", *side_accounts())
        .select("*", explode_sides("accounts"))
        .withColumn("won", side_won().cast("long"))
        .select(explode("accounts").alias("account_id"), *_RESULT_COLUMNS)
    )
    latest_results = results.mapInPandas(_prune_to_latest_results, results.schema)
    bucketed = latest_results.withColumn(
        "bucket", pmod(xxhash64("account_id"), lit(buckets))
    )
    changes = bucketed.groupBy("bucket").applyInPandasWithState(
        _update_forms,
        _FORM_SCHEMA,
        "results binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder / "changes", batch_id)

    return for_each_batch(changes, folder, write_changes).outputMode("update")


def _prune_to_latest_results(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each chunk by latest fetch and keep its last ten results per account."""

    def prune(chunk: list[pd.DataFrame]) -> pd.DataFrame:
        sorted_results = pd.concat(chunk).sort_values(_RESULT_COLUMNS)
        deduplicated = sorted_results.drop_duplicates(
            ["account_id", "start_time", "match_id"], keep="last"
        )
        return deduplicated.groupby("account_id").tail(FORM_LENGTH)

    buffer = []
    for frame in frames:
        buffer.append(frame)
        if sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
            yield prune(buffer)
            buffer = []
    if buffer:
        yield prune(buffer)


def _update_forms(
    _: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new results into a bucket's state and yield the form of each changed account."""
    state_bytes = zlib.decompress(state.get[0]) if state.exists else b""
    existing = np.frombuffer(state_bytes, "<i8").reshape(len(_STATE_COLUMNS), -1)
    # The array has one column per result and one row per field; an extra row flags new results.
    results = np.vstack([existing, np.zeros(existing.shape[1], np.int64)])
    for frame in frames:
        incoming = np.ones((len(results), len(frame)), np.int64)
        incoming[:-1] = frame.to_numpy(np.int64).T[: len(_STATE_COLUMNS)]
        results = _latest_results_per_account(np.hstack([results, incoming]))
    account_ids, _, match_ids, _, won, is_new = results
    changed_ids = np.unique(account_ids[is_new == 1])
    if len(changed_ids):
        state.update((zlib.compress(results[:-1].astype("<i8").tobytes(), 1),))
        outcomes = np.where(won, b"W", b"L").tobytes().decode()
        starts, ends = (
            account_ids.searchsorted(changed_ids, side).tolist()
            for side in ("left", "right")
        )
        forms = [
            (
                account_id,
                outcomes[start:end],
                outcomes.count("W", start, end),
                int(match_ids[end - 1]),
            )
            for account_id, start, end in zip(
                changed_ids.tolist(), starts, ends, strict=True
            )
        ]
        yield pd.DataFrame(np.array(forms, object), columns=_FORM_COLUMNS, dtype=object)


def _latest_results_per_account(results: np.ndarray) -> np.ndarray:
    """Return each account's last ten results in order, deduplicated by latest fetch.

    A result already in state takes precedence over an identical incoming one.
    """
    sorted_results = results[:, np.lexsort([-results[-1], *results[-2::-1]])]
    is_latest_fetch = np.ones(sorted_results.shape[1], bool)
    is_latest_fetch[:-1] = (sorted_results[:3, :-1] != sorted_results[:3, 1:]).any(0)
    deduplicated = sorted_results[:, is_latest_fetch]
    is_recent = np.ones(deduplicated.shape[1], bool)
    is_recent[:-FORM_LENGTH] = (
        deduplicated[0, :-FORM_LENGTH] != deduplicated[0, FORM_LENGTH:]
    )
    return deduplicated[:, is_recent]
